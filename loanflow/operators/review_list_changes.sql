-- Copies of each distinct row are numbered per list; copies without a partner of the same number in the other list are changes.
WITH dates AS (
    SELECT DISTINCT run_date FROM published_review ORDER BY run_date DESC LIMIT 2
), rows AS (
    SELECT *, run_date = (SELECT max(run_date) FROM dates) AS is_new,
           row_number() OVER (PARTITION BY run_date, app_id, app_detail_id, app_date, trade_name, company_ownership_type_name, amendment_completed_date, decision_status_date,
               decision_status_name, product_short_name, amount_requested, paynet, servicing_officer, processor_name, beneficial_ownership_form_question,
               current_queue, district, stips54_103, bdo, loan_officer, work_flow_status_name, account_number) AS copy
    FROM published_review WHERE run_date IN (SELECT run_date FROM dates)
), o AS (SELECT * EXCLUDE (run_date, is_new) FROM rows WHERE NOT is_new
), n AS (SELECT * EXCLUDE (run_date, is_new) FROM rows WHERE is_new
), open AS (
    SELECT app_id, app_detail_id, 1 AS added, 0 AS removed FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
    UNION ALL SELECT app_id, app_detail_id, 0, 1 FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
), d AS (
    SELECT app_id, app_detail_id, sum(added) AS rows_added, sum(removed) AS rows_removed,
           (app_id, app_detail_id) IN (SELECT (app_id, app_detail_id) FROM o) AS in_old,
           (app_id, app_detail_id) IN (SELECT (app_id, app_detail_id) FROM n) AS in_new
    FROM open GROUP BY ALL
), sets AS (
    SELECT app_id, app_detail_id, is_new,
           list_sort(list(DISTINCT coalesce('=' || app_date, 'none'))) AS app_date,
           list_sort(list(DISTINCT coalesce('=' || trade_name, 'none'))) AS trade_name,
           list_sort(list(DISTINCT coalesce('=' || company_ownership_type_name, 'none'))) AS company_ownership_type_name,
           list_sort(list(DISTINCT coalesce('=' || amendment_completed_date, 'none'))) AS amendment_completed_date,
           list_sort(list(DISTINCT coalesce('=' || decision_status_date, 'none'))) AS decision_status_date,
           list_sort(list(DISTINCT coalesce('=' || decision_status_name, 'none'))) AS decision_status_name,
           list_sort(list(DISTINCT coalesce('=' || product_short_name, 'none'))) AS product_short_name,
           list_sort(list(DISTINCT coalesce('=' || amount_requested, 'none'))) AS amount_requested,
           list_sort(list(DISTINCT coalesce('=' || paynet, 'none'))) AS paynet,
           list_sort(list(DISTINCT coalesce('=' || servicing_officer, 'none'))) AS servicing_officer,
           list_sort(list(DISTINCT coalesce('=' || processor_name, 'none'))) AS processor_name,
           list_sort(list(DISTINCT coalesce('=' || beneficial_ownership_form_question, 'none'))) AS beneficial_ownership_form_question,
           list_sort(list(DISTINCT coalesce('=' || current_queue, 'none'))) AS current_queue,
           list_sort(list(DISTINCT coalesce('=' || district, 'none'))) AS district,
           list_sort(list(DISTINCT coalesce('=' || stips54_103, 'none'))) AS stips54_103,
           list_sort(list(DISTINCT coalesce('=' || bdo, 'none'))) AS bdo,
           list_sort(list(DISTINCT coalesce('=' || loan_officer, 'none'))) AS loan_officer,
           list_sort(list(DISTINCT coalesce('=' || work_flow_status_name, 'none'))) AS work_flow_status_name,
           list_sort(list(DISTINCT coalesce('=' || account_number, 'none'))) AS account_number
    FROM rows GROUP BY ALL
)
SELECT d.app_id, d.app_detail_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CAST(rows_added AS BIGINT) AS rows_added, CAST(rows_removed AS BIGINT) AS rows_removed,
       CASE WHEN in_old AND in_new THEN concat_ws(',',
           CASE WHEN a.app_date <> b.app_date THEN 'app_date' END,
           CASE WHEN a.trade_name <> b.trade_name THEN 'trade_name' END,
           CASE WHEN a.company_ownership_type_name <> b.company_ownership_type_name THEN 'company_ownership_type_name' END,
           CASE WHEN a.amendment_completed_date <> b.amendment_completed_date THEN 'amendment_completed_date' END,
           CASE WHEN a.decision_status_date <> b.decision_status_date THEN 'decision_status_date' END,
           CASE WHEN a.decision_status_name <> b.decision_status_name THEN 'decision_status_name' END,
           CASE WHEN a.product_short_name <> b.product_short_name THEN 'product_short_name' END,
           CASE WHEN a.amount_requested <> b.amount_requested THEN 'amount_requested' END,
           CASE WHEN a.paynet <> b.paynet THEN 'paynet' END,
           CASE WHEN a.servicing_officer <> b.servicing_officer THEN 'servicing_officer' END,
           CASE WHEN a.processor_name <> b.processor_name THEN 'processor_name' END,
           CASE WHEN a.beneficial_ownership_form_question <> b.beneficial_ownership_form_question THEN 'beneficial_ownership_form_question' END,
           CASE WHEN a.current_queue <> b.current_queue THEN 'current_queue' END,
           CASE WHEN a.district <> b.district THEN 'district' END,
           CASE WHEN a.stips54_103 <> b.stips54_103 THEN 'stips54_103' END,
           CASE WHEN a.bdo <> b.bdo THEN 'bdo' END,
           CASE WHEN a.loan_officer <> b.loan_officer THEN 'loan_officer' END,
           CASE WHEN a.work_flow_status_name <> b.work_flow_status_name THEN 'work_flow_status_name' END,
           CASE WHEN a.account_number <> b.account_number THEN 'account_number' END) END AS changed_columns
FROM d LEFT JOIN sets a ON a.app_id = d.app_id AND a.app_detail_id = d.app_detail_id AND NOT a.is_new
LEFT JOIN sets b ON b.app_id = d.app_id AND b.app_detail_id = d.app_detail_id AND b.is_new
