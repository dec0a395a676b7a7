WITH days AS (
    SELECT
        region, state, year,
        make_date(year, month, day) AS date,
        sum(risk_index_score) AS risk_score,
        first(alert_type ORDER BY risk_index_score DESC, alert_type) AS main_alert
    FROM ${gold_regional_risk}
    WHERE region IS NOT NULL AND state IS NOT NULL AND year IS NOT NULL AND alert_type <> 'normal'
    GROUP BY ALL
)
SELECT
    region, state, year,
    (row_number() OVER (PARTITION BY region, state, year ORDER BY risk_score DESC, date))::INT
        AS risk_rank,
    date, risk_score, main_alert
FROM days
QUALIFY risk_rank <= 5
