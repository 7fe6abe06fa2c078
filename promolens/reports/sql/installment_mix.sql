WITH months AS (
    SELECT category AS merchant_category, date_trunc('month', day)::DATE AS month,
           sum(if(installments = 1, amount, 0)) AS amount_1,
           sum(if(installments = 3, amount, 0)) AS amount_3,
           sum(if(installments = 6, amount, 0)) AS amount_6,
           sum(if(installments = 12, amount, 0)) AS amount_12,
           sum(amount) - amount_1 - amount_3 - amount_6 - amount_12 AS amount_other,
           amount_3 / sum(amount) AS share_3
    FROM valid_purchases
    GROUP BY 1, 2
)
SELECT this.*, earlier.share_3 AS previous_share_3
FROM months this
LEFT JOIN months earlier
       ON earlier.merchant_category = this.merchant_category AND earlier.month + INTERVAL 1 MONTH = this.month
