SELECT company_id, start_month, end_month, num_months, red_months, backslid, recovered
FROM spells
