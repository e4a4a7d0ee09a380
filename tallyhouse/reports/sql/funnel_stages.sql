SELECT * FROM (
    VALUES (1, 'subscriber', 'subscriber'), (2, 'lead', 'lead'), (3, 'marketingqualifiedlead', 'MQL'),
           (4, 'salesqualifiedlead', 'SQL'), (5, 'opportunity', 'opportunity'), (6, 'customer', 'customer')
) AS stages(stage_order, lifecycle_stage, stage_label)
