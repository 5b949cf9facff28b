, shares AS (
  SELECT e.ledger_id, g.macro_group, s.ledger_year,
    CAST(coalesce(sum(abs(e.amount)) FILTER (WHERE e.macro_group = g.macro_group), 0) * 100 AS HUGEINT) AS part_cents,
    CAST(sum(abs(e.amount)) * 100 AS HUGEINT) AS all_cents
  FROM real_exp e JOIN ledger_settings s USING (ledger_id),
    (VALUES ('Despesas essenciais'), ('Gastos não essenciais'), ('Impostos e taxas')) g(macro_group)
  GROUP BY ALL),
rounded AS (
  SELECT ledger_id, macro_group, ledger_year,
    CAST(CAST((part_cents * 20000 + all_cents) // (2 * all_cents) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS share
  FROM shares)
SELECT r.ledger_id, r.macro_group, r.ledger_year, r.share, count(*) AS peers,
  CAST(median(CAST(o.share AS DOUBLE)) AS DECIMAL(6,3)) AS peer_median, count(*) FILTER (WHERE o.share < r.share) AS peers_below
FROM rounded r JOIN rounded o USING (macro_group, ledger_year)
GROUP BY r.ledger_id, r.macro_group, r.ledger_year, r.share
