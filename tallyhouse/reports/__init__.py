"""Business reports on revenue, customers, marketing and the shop."""
