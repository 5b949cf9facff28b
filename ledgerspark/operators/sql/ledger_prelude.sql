flat AS (
  SELECT ledger_id, page_id, snapshot_at, response_no, last_edited_time, archived,
    properties."Data".formula.string AS date_text,
    coalesce(properties."Banco"."select".name, 'N/A') AS bank,
    CASE WHEN properties."Transação" IS NULL THEN 'N/A'
         WHEN coalesce(len(properties."Transação".title), 0) = 0 THEN 'Sem Título'
         ELSE coalesce(properties."Transação".title[1].plain_text, 'N/A') END AS title,
    coalesce(CAST(round(CAST(CAST(properties."Valor".number AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)),
             CAST(0 AS DECIMAL(18,2))) AS stored_amount,
    coalesce(properties."Tipo de despesa"."select".name, 'N/A') AS category,
    coalesce(properties."Mês de pagamento"."select".name, 'N/A') AS pay_month,
    coalesce(properties."Favorecido".rich_text[1].plain_text, 'N/A') AS payee,
    coalesce(properties."Descrição".rich_text[1].plain_text, 'N/A') AS description,
    coalesce(properties."Parcela".rich_text[1].plain_text, 'N/A') AS installment,
    properties."Valor".number IS NULL AS number_missing
  FROM landed_pages
),
current_pages AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY ledger_id, page_id
                             ORDER BY last_edited_time DESC, snapshot_at DESC, response_no DESC) = 1
),
L AS (
  SELECT c.ledger_id, c.page_id AS txn_id,
    CASE WHEN regexp_full_match(c.date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(c.date_text, '%d/%m/%Y') AS DATE) END AS txn_date,
    c.bank, c.title, CAST(-c.stored_amount AS DECIMAL(18,2)) AS amount, c.category, c.pay_month,
    c.payee, c.description, c.installment,
    coalesce(g.macro_group, 'Outros') AS macro_group, m.month_no
  FROM current_pages c
  LEFT JOIN category_groups g ON g.category = c.category
  LEFT JOIN pay_months m ON m.pay_month = c.pay_month
  WHERE NOT c.archived
),
ledger_ids AS (
  SELECT ledger_id FROM landed_pages UNION SELECT ledger_id FROM ledger_settings
  UNION SELECT ledger_id FROM spending_caps UNION SELECT ledger_id FROM debts
),
caps_wide AS (
  SELECT ledger_id,
    max(CASE WHEN macro_group = 'Despesas essenciais' THEN cap END) AS cap_essentials,
    max(CASE WHEN macro_group = 'Gastos não essenciais' THEN cap END) AS cap_discretionary,
    max(CASE WHEN macro_group = 'Impostos e taxas' THEN cap END) AS cap_taxes
  FROM spending_caps GROUP BY ledger_id
),
debts_wide AS (
  SELECT ledger_id,
    max(CASE WHEN liability = 'house' THEN debt END) AS house_debt,
    max(CASE WHEN liability = 'land' THEN debt END) AS land_debt
  FROM debts GROUP BY ledger_id
),
params AS (
  SELECT i.ledger_id, coalesce(s.owner_name, 'Usuario') AS own_name,
    coalesce(CAST(round(CAST(CAST(s.opening_balance AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 0) AS opening_balance,
    coalesce(CAST(round(CAST(CAST(s.investment_target AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 0) AS investment_target,
    coalesce(CAST(round(CAST(CAST(c.cap_essentials AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 0) AS cap_essentials,
    coalesce(CAST(round(CAST(CAST(c.cap_discretionary AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 0) AS cap_discretionary,
    coalesce(CAST(round(CAST(CAST(c.cap_taxes AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 0) AS cap_taxes,
    coalesce(CAST(round(CAST(CAST(d.house_debt AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 0) AS house_debt,
    coalesce(CAST(round(CAST(CAST(d.land_debt AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 0) AS land_debt
  FROM ledger_ids i
  LEFT JOIN ledger_settings s USING (ledger_id)
  LEFT JOIN caps_wide c USING (ledger_id)
  LEFT JOIN debts_wide d USING (ledger_id)
),
real_exp AS (
  SELECT * FROM L WHERE amount < 0 AND macro_group <> 'Investimentos'
    AND NOT contains(lower(category), 'pagamento de cartão')
),
real_inc AS (
  SELECT * FROM L WHERE amount > 0 AND macro_group <> 'Investimentos'
    AND NOT contains(lower(category), 'pagamento de cartão')
),
inv_flows AS (SELECT * FROM L WHERE macro_group = 'Investimentos'),
analysis AS (
  SELECT *, CAST(abs(amount) AS DECIMAL(18,2)) AS abs_amount FROM L
  WHERE amount < 0 AND NOT contains(lower(category), 'pagamento de cartão')
    AND NOT contains(lower(category), 'investiment')
),
totals AS (
  SELECT ledger_id, pay_month, month_no,
    CAST(coalesce(sum(CASE WHEN amount > 0 AND macro_group <> 'Investimentos'
                            AND NOT contains(lower(category), 'pagamento de cartão') THEN amount END), 0) AS DECIMAL(18,2)) AS income,
    CAST(coalesce(sum(CASE WHEN amount < 0 AND macro_group <> 'Investimentos'
                            AND NOT contains(lower(category), 'pagamento de cartão') THEN -amount END), 0) AS DECIMAL(18,2)) AS spend,
    CAST(coalesce(sum(CASE WHEN macro_group = 'Investimentos' THEN amount END), 0) AS DECIMAL(18,2)) AS net_inv
  FROM L WHERE month_no IS NOT NULL
  GROUP BY ledger_id, pay_month, month_no
),
flow AS (
  SELECT ledger_id, pay_month, month_no, income, spend, net_inv,
    CAST(greatest(-net_inv, 0) AS DECIMAL(18,2)) AS invested,
    CAST(income + greatest(net_inv, 0) AS DECIMAL(18,2)) AS total_income,
    CAST(income + greatest(net_inv, 0) - spend - greatest(-net_inv, 0) AS DECIMAL(18,2)) AS free_cash,
    CAST(income + greatest(net_inv, 0) - spend AS DECIMAL(18,2)) AS saved,
    CASE WHEN income + greatest(net_inv, 0) > 0
         THEN CAST(income + greatest(net_inv, 0) - spend AS DOUBLE) * 100.0 / CAST(income + greatest(net_inv, 0) AS DOUBLE)
         ELSE 0.0 END AS savings_rate
  FROM totals
),
available AS (SELECT DISTINCT ledger_id, pay_month, month_no FROM L WHERE month_no IS NOT NULL),
parsed AS (
  SELECT *,
    TRY_CAST(regexp_extract(installment, '^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS inst_no,
    TRY_CAST(regexp_extract(installment, '^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$', 2) AS INTEGER) AS inst_total
  FROM L
  WHERE regexp_full_match(installment, '\s*[+-]?[0-9]+\s*/\s*[+-]?[0-9]+\s*')
),
expanded AS (
  SELECT p.ledger_id, p.txn_id, CAST(o.offset AS INTEGER) AS "offset",
    ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][((10 + o.offset) % 12) + 1] AS proj_month,
    CAST(((10 + o.offset) % 12) + 1 AS INTEGER) AS proj_month_no,
    CAST(abs(p.amount) AS DECIMAL(18,2)) AS amount, p.title, p.bank,
    CAST(p.inst_no + o.offset AS VARCHAR) || '/' || CAST(p.inst_total AS VARCHAR) AS label
  FROM parsed p, LATERAL (SELECT unnest(range(0, p.inst_total - p.inst_no + 1)) AS offset) o
  WHERE p.inst_no IS NOT NULL AND p.inst_total IS NOT NULL
    AND CAST(p.inst_total AS BIGINT) - p.inst_no + 1 BETWEEN 1 AND 1200
),
report_month AS (
  SELECT ledger_id, arg_min(pay_month, (month_no <> 11, month_no)) AS pay_month,
         arg_min(month_no, (month_no <> 11, month_no)) AS month_no
  FROM available GROUP BY ledger_id
),
goal AS (
  SELECT t.ledger_id, t.pay_month, t.month_no,
    CAST(greatest(-t.net_inv, 0) AS DECIMAL(18,2)) AS invested,
    p.investment_target AS target,
    CAST(greatest(-t.net_inv, 0) - p.investment_target AS DECIMAL(18,2)) AS diff,
    CASE WHEN p.investment_target > 0
         THEN CAST(greatest(-t.net_inv, 0) AS DOUBLE) * 100.0 / CAST(p.investment_target AS DOUBLE) ELSE 0.0 END AS pct
  FROM totals t JOIN params p USING (ledger_id)
),
actuals AS (
  SELECT a.ledger_id, a.pay_month, a.month_no, a.macro_group,
    CASE a.macro_group WHEN 'Despesas essenciais' THEN p.cap_essentials
                       WHEN 'Gastos não essenciais' THEN p.cap_discretionary
                       ELSE p.cap_taxes END AS cap,
    CAST(coalesce((SELECT sum(abs(e.amount)) FROM real_exp e
                   WHERE e.ledger_id = a.ledger_id AND e.month_no = a.month_no AND e.macro_group = a.macro_group), 0)
         AS DECIMAL(18,2)) AS actual
  FROM (SELECT *, unnest(['Despesas essenciais', 'Gastos não essenciais', 'Impostos e taxas']) AS macro_group
        FROM available) a
  LEFT JOIN params p USING (ledger_id)
),
variance AS (
  SELECT *, CAST(greatest(cap - actual, 0) AS DECIMAL(18,2)) AS slack,
    CAST(greatest(actual - cap, 0) AS DECIMAL(18,2)) AS overrun, actual <= cap AS within
  FROM actuals
),
impact AS (
  SELECT *, CAST(CASE WHEN category = 'Rendimento' THEN abs(amount) ELSE -amount END AS DECIMAL(18,2)) AS impact
  FROM L WHERE category IN ('Rendimento', 'Renda fixa')
),
payments AS (
  SELECT *, CASE category WHEN 'Moradia' THEN 'house' ELSE 'land' END AS liability,
    CAST(abs(amount) AS DECIMAL(18,2)) AS abs_amount
  FROM L WHERE amount < 0 AND category IN ('Moradia', 'Imóveis')
),
balance AS (
  SELECT p.ledger_id, p.opening_balance AS opening,
    CAST(coalesce((SELECT sum(i.impact) FROM impact i WHERE i.ledger_id = p.ledger_id), 0) AS DECIMAL(18,2)) AS growth
  FROM params p
)
