-- Every target row beside its source row; a column counts as changed where any of them differs.
WITH shared AS (
  SELECT s.cust_ref_id IS NOT NULL AS in_src, t.cust_ref_id IS NOT NULL AS in_trg, coalesce(s.cust_ref_id, t.cust_ref_id) AS k,
         list_filter([
           CASE WHEN s.acct_status IS DISTINCT FROM t.acct_status THEN 'acct_status' END,
           CASE WHEN s.bal_amt IS DISTINCT FROM t.bal_amt THEN 'bal_amt' END,
           CASE WHEN s.branch_no IS DISTINCT FROM t.branch_no THEN 'branch_no' END,
           CASE WHEN s.credit_lmt IS DISTINCT FROM t.credit_lmt THEN 'credit_lmt' END,
           CASE WHEN s.interest_rate IS DISTINCT FROM t.interest_rate THEN 'interest_rate' END,
           CASE WHEN s.paid_flag IS DISTINCT FROM t.paid_flag THEN 'paid_flag' END,
           CASE WHEN s.pref_val IS DISTINCT FROM t.pref_val THEN 'pref_val' END,
           CASE WHEN s.risk_score IS DISTINCT FROM t.risk_score THEN 'risk_score' END,
           CASE WHEN s.tier_cd IS DISTINCT FROM t.tier_cd THEN 'tier_cd' END], lambda x: x IS NOT NULL) AS differs
  FROM cust_profile_src s FULL JOIN cust_profile_trg t ON s.cust_ref_id = t.cust_ref_id
),
k AS (
  SELECT k AS cust_ref_id, bool_or(in_src) AS in_src, count(*) FILTER (WHERE in_trg) AS target_rows,
         CASE WHEN bool_or(in_src) AND bool_or(in_trg) THEN list_sort(list_distinct(flatten(list(differs)))) ELSE [] END AS changed
  FROM shared GROUP BY k
)
SELECT cust_ref_id, CASE WHEN target_rows = 0 THEN 'insert' WHEN NOT in_src THEN 'delete' ELSE 'update' END AS action,
       target_rows, changed
FROM k WHERE target_rows <> 1 OR NOT in_src OR len(changed) > 0
