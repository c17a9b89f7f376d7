WITH numbered AS ($numbered_contacts)
SELECT
    one.pathway_id,
    one.cohort,
    one.contact_id AS first_contact_id,
    one.contact_date AS first_date,
    one.wait AS first_wait_days,
    two.contact_id AS second_contact_id,
    two.contact_date AS second_date,
    two.wait AS second_wait_days
FROM numbered one
LEFT JOIN numbered two ON two.pathway_id = one.pathway_id AND two.cohort = one.cohort AND two.number = 2
WHERE one.number = 1
