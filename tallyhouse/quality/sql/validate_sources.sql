-- uses: batch_validation
SELECT * FROM batch_validation WHERE errors IS NOT NULL
