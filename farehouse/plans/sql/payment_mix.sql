SELECT borough, pickup_month, count(*) AS trips,
       count(*) FILTER (payment_type = 1) AS card, count(*) FILTER (payment_type = 2) AS cash,
       count(*) FILTER (payment_type = 3) AS no_charge, count(*) FILTER (payment_type = 4) AS dispute,
       count(*) FILTER (payment_type = 5) AS "unknown", count(*) FILTER (payment_type = 6) AS voided,
       count(*) FILTER (payment_type NOT BETWEEN 1 AND 6) AS other, card / nullif(card + cash, 0) AS card_share
FROM rides JOIN zones ON locationid = pulocationid
GROUP BY 1, 2
