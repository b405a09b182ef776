-- Landed lines. `object` is the line's text if that is one JSON object.
SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at),
       trim(line_text, E' \t\r\n') = '' AS is_blank,
       CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS object,
       CASE folder
           WHEN 'customers' THEN ['customer_id', 'name', 'dob', 'updated_at', 'credit_score', 'occupation', 'address']
           WHEN 'policies' THEN ['policy_id', 'customer_id', 'vehicle_id', 'policy_type', 'start_date', 'end_date',
                                 'premium_amount', 'coverage_limit']
           WHEN 'claims' THEN ['claim_id', 'policy_id', 'incident_date', 'filed_date', 'claim_amount', 'status',
                               'claim_type']
           WHEN 'payouts' THEN ['claim_id', 'payment_date', 'amount_paid', 'payment_method']
           WHEN 'telematics' THEN ['policy_id', 'timestamp', 'speed', 'mileage', 'hard_braking_event']
           ELSE []
       END AS declared
FROM landing_lines
