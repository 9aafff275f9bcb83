-- uses: spend_kpi
SELECT * FROM spend_kpi
