"""A 21-row ledger that exercises the accounting rules, with hand-worked expected values.

The ledger, its owner and all payees are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark import jobs
from tests.builders import ABSENT, landed_row, properties, write_tables

AS_OF = dt.date(2026, 11, 15)

# txn_id, date, bank, title, stored amount (source sign), category, month, payee, description, installment
GOLDEN = [
    ("1", "05/01/2026", "A", "Salário", -8000.00, "Remuneração", "Janeiro", ABSENT, "Empresa", ABSENT),
    ("2", "10/01/2026", "A", "Casa", 2000.00, "Moradia", "Janeiro", "Construtora", ABSENT, ABSENT),
    ("3", "12/01/2026", "B", "Mercado", 600.50, "Supermercado", "Janeiro", "Mercado Sol", ABSENT, ABSENT),
    ("4", "15/01/2026", "A", "Aporte", 1500.00, "Renda fixa", "Janeiro", "Ana Lima", ABSENT, ABSENT),
    ("5", "28/12/2025", "A", "Lote", 700.00, "Imóveis", "Janeiro", "Loteadora", ABSENT, ABSENT),
    ("6", "20/01/2026", "A", "Fatura", 900.00, "Pagamento de cartão", "Janeiro", "Cartão B", ABSENT, ABSENT),
    ("7", "21/01/2026", "B", "Notebook", 300.00, "Eletrônicos", "Janeiro", "Loja Tech", ABSENT, "2/5"),
    ("8", "31/01/2026", "A", "Juros", -80.00, "Rendimento", "Janeiro", ABSENT, "CDB", ABSENT),
    ("9", "25/01/2026", "A", "Tarifa", 40.00, "Taxas bancárias", "Janeiro", "Cartao A", ABSENT, ABSENT),
    ("10", "05/02/2026", "A", "Salário", -8000.00, "Remuneração", "Fevereiro", ABSENT, "Empresa", ABSENT),
    ("11", "06/02/2026", "A", "Resgate", -1000.00, "Renda fixa", "Fevereiro", ABSENT, "CDB", ABSENT),
    ("12", "10/02/2026", "A", "Casa", 2000.00, "Moradia", "Fevereiro", "Construtora", ABSENT, ABSENT),
    ("13", "11/02/2026", "A", "Reembolso", -150.00, "Plano de saúde", "Fevereiro", ABSENT, "Consulta", ABSENT),
    ("14", "20/02/2026", "A", "Fatura", 250.00, "PAGAMENTO DE CARTÃO", "Fevereiro", ABSENT, ABSENT, ABSENT),
    ("15", "21/02/2026", "B", "Feira", 120.00, "Supermercado", "Fevereiro", "Banana Boa", ABSENT, ABSENT),
    ("16", "31/02/2026", "B", "Cripto", 50.00, "Investimento cripto", "Fevereiro", "Corretora", ABSENT, "x/y"),
    ("17", "02/03/2026", "B", "Viagem", 400.00, "Viagens", "Março", "Agência", ABSENT, "1/14"),
    ("18", "03/03/2026", "B", "Cinema", 60.00, "Lazer", "Março", "Cine", ABSENT, "5/3"),
    ("19", "04/03/2026", "B", "Flores", 60.00, "Presentes", "Março", "Bazar", ABSENT, "1/2/3"),
    ("20", "N/A", ABSENT, None, None, ABSENT, ABSENT, ABSENT, ABSENT, ABSENT),
    ("21", "09/03/2026", "A", "Juros", -20.00, "Rendimento", ABSENT, ABSENT, "CDB", ABSENT),
]


def golden_rows():
    rows = []
    for txn, date, bank, title, amount, category, month, payee, description, installment in GOLDEN:
        props = properties(date=date, bank=bank, title=title, amount=amount, category=category, month=month,
                           payee=payee, description=description, installment=installment)
        rows.append(landed_row(1, txn, props))
    return rows


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    settings = [(1, "db-1", "Ana", 2026, 10000.0, 1000.0, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))]
    caps = [(1, "Despesas essenciais", 2500.0), (1, "Gastos não essenciais", 500.0), (1, "Impostos e taxas", 40.0)]
    debts = [(1, "house", "Moradia", 200000.0), (1, "land", "Imóveis", 50000.0)]
    return write_tables(spark, folder, golden_rows(), settings, caps, debts)


def D(x):
    return Decimal(x).quantize(Decimal("0.01"))


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_ledger_defaults(spark, golden):
    rows = by(jobs.ingest_ledger(spark, golden).collect(), "txn_id")
    assert len(rows) == 21
    empty = rows["20"]
    assert (empty.bank, empty.title, empty.amount, empty.category, empty.pay_month) == ("N/A", "Sem Título", D(0), "N/A", "N/A")
    assert empty.txn_date is None and empty.month_no is None and empty.macro_group == "Outros"
    assert rows["16"].txn_date is None and rows["16"].macro_group == "Outros"
    assert rows["1"].amount == D(8000) and rows["2"].amount == D(-2000)
    assert rows["5"].txn_date == dt.date(2025, 12, 28)


def test_cash_flow(spark, golden):
    flow = by(jobs.cash_flow(spark, golden).collect(), "pay_month")
    assert set(flow) == {"Janeiro", "Fevereiro", "Março"}
    jan, feb, mar = flow["Janeiro"], flow["Fevereiro"], flow["Março"]
    assert (jan.income, jan.spend, jan.net_inv, jan.invested, jan.total_income, jan.free_cash) == (
        D(8080), D("2940.50"), D(-2200), D(2200), D(8080), D("2939.50"))
    assert round(jan.savings_rate, 4) == 63.6077
    assert (feb.income, feb.spend, feb.net_inv, feb.invested, feb.total_income, feb.free_cash) == (
        D(8150), D(2170), D(1000), D(0), D(9150), D(6980))
    assert round(feb.savings_rate, 4) == 76.2842
    assert (mar.total_income, mar.free_cash, mar.savings_rate) == (D(0), D(-520), 0.0)


def test_three_expense_definitions(spark, golden):
    def total(df, column):
        return sum(abs(r[column]) for r in df.collect())

    assert total(jobs.real_expenses(spark, golden), "amount") == D("5630.50")
    assert total(jobs.gross_outflows(spark, golden), "abs_amount") == D("8080.50")
    assert total(jobs.analysis_expenses(spark, golden), "abs_amount") == D("7780.50")


def test_allocation_and_net_invested(spark, golden):
    alloc = by(jobs.cash_allocation(spark, golden).collect(), "pay_month", "segment")
    assert alloc[("Março", "Sobra na Conta")].value == D(0)
    assert alloc[("Março", "Custos")].value == D(520)
    net = {r.pay_month: r.net_invested for r in jobs.net_invested(spark, golden).collect()}
    assert net == {"Janeiro": D(2200), "Fevereiro": D(-1000), "Março": D(0)}


def test_spend_by_bank_and_balance(spark, golden):
    banks = {(r.pay_month, r.bank): r.spend for r in jobs.spend_by_bank(spark, golden).collect()}
    assert banks == {("Janeiro", "A"): D(2040), ("Janeiro", "B"): D("900.50"), ("Fevereiro", "A"): D(2000),
                     ("Fevereiro", "B"): D(170), ("Março", "B"): D(520)}
    balance = {r.pay_month: (r.balance, r.position) for r in jobs.monthly_balance(spark, golden).collect()}
    assert balance == {"Janeiro": (D("2039.50"), 1), "Fevereiro": (D(6730), 2), "Março": (D(-520), 3), "N/A": (D(20), 4)}


def test_trees(spark, golden):
    income = {r.category: r.total for r in jobs.income_tree(spark, golden).collect() if r.level == "category"}
    assert income == {"Remuneração": D(16000), "Renda fixa": D(1000), "Plano de saúde": D(150), "Rendimento": D(100)}
    outflow = {r.macro_group: r.total for r in jobs.outflow_tree(spark, golden).collect() if r.level == "group"}
    assert outflow == {"Despesas essenciais": D("4720.50"), "Gastos não essenciais": D(820), "Impostos e taxas": D(40),
                       "Investimentos": D(2200), "Outros": D(300)}
    drill = jobs.spend_drilldown(spark, golden).collect()
    levels = {(r.level, r.category, r.title): r.total for r in drill}
    assert levels[("group", None, None)] == D("4720.50")
    assert levels[("category", "Moradia", None)] == D(4000)
    assert levels[("title", "Supermercado", "Feira")] == D(120)


def test_spend_by_month_group_and_payees(spark, golden):
    groups = {(r.pay_month, r.macro_group): r.total for r in jobs.spend_by_month_group(spark, golden).collect()}
    assert groups == {("Janeiro", "Despesas essenciais"): D("2600.50"), ("Janeiro", "Gastos não essenciais"): D(300),
                      ("Janeiro", "Impostos e taxas"): D(40), ("Janeiro", "Investimentos"): D(2200),
                      ("Fevereiro", "Despesas essenciais"): D(2120), ("Março", "Gastos não essenciais"): D(520)}
    payees = sorted((r.rank, r.payee, r.total) for r in jobs.top_payees(spark, golden).collect())
    assert payees == [(1, "Construtora", D(4000)), (2, "Loteadora", D(700)), (3, "Mercado Sol", D("600.50")),
                      (4, "Agência", D(400)), (5, "Loja Tech", D(300)), (6, "Bazar", D(60)), (7, "Cine", D(60))]


def test_statements(spark, golden):
    feb = sorted((r.position, r.txn_id) for r in jobs.expense_statement(spark, golden).collect() if r.pay_month == "Fevereiro")
    assert feb == [(1, "12"), (2, "15"), (3, "16")]
    jan = sorted((r.position, r.txn_id) for r in jobs.investment_statement(spark, golden).collect() if r.pay_month == "Janeiro")
    assert jan == [(1, "5"), (2, "4")]


def test_installments(spark, golden):
    expanded = jobs.expand_installments(spark, golden, AS_OF).collect()
    assert len(expanded) == 18
    cost = {r.proj_month_no: r.total for r in jobs.projected_cost(spark, golden, AS_OF).collect()}
    assert cost[11] == cost[12] == D(1100)
    assert cost[1] == cost[2] == D(700)
    assert all(cost[m] == D(400) for m in range(3, 11))
    order = sorted((r.position, r.proj_month_no) for r in jobs.projected_months(spark, golden, AS_OF).collect())
    assert [m for _, m in order][:3] == [11, 12, 1]
    detail = sorted((r.position, r.txn_id, r.offset, r.label) for r in jobs.installment_detail(spark, golden, AS_OF).collect())
    assert detail == [(1, "17", 0, "1/14"), (2, "17", 12, "13/14"), (3, "7", 0, "2/5")]


def test_goals(spark, golden):
    goal = by(jobs.investment_goal(spark, golden).collect(), "pay_month")
    assert (goal["Janeiro"].diff, goal["Janeiro"].pct, goal["Janeiro"].progress) == (D(1200), 220.0, 1.0)
    assert (goal["Fevereiro"].diff, goal["Fevereiro"].pct, goal["Fevereiro"].progress) == (D(-1000), 0.0, 0.0)
    var = by(jobs.budget_variance(spark, golden).collect(), "pay_month", "macro_group")
    assert var[("Janeiro", "Despesas essenciais")].overrun == D("100.50")
    assert var[("Janeiro", "Gastos não essenciais")].slack == D(200)
    assert var[("Janeiro", "Impostos e taxas")].slack == D(0) and var[("Janeiro", "Impostos e taxas")].within
    assert var[("Março", "Gastos não essenciais")].overrun == D(20)
    assert var[("Março", "Despesas essenciais")].slack == D(2500)
    segments = jobs.budget_segments(spark, golden).collect()
    assert len(segments) == 27
    labels = by(jobs.variance_labels(spark, golden).collect(), "pay_month", "subject")
    assert labels[("Janeiro", "Despesas essenciais")].label == "-R$ 100,50 (Estouro)"
    assert labels[("Janeiro", "Investimentos")].label == "R$ 1.200,00 (Acima da meta)"


def test_wealth(spark, golden):
    worth = jobs.net_worth(spark, golden).collect()[0]
    assert (worth.balance, worth.net_worth) == (D(10600), D(-239400))
    running = {r.pay_month: r.balance for r in jobs.asset_running_balance(spark, golden).collect()}
    assert running == {"Janeiro": D(11580), "Fevereiro": D(10580), "N/A": D(10600)}
    debts = {r.liability: (r.paid, r.remaining) for r in jobs.liability_summary(spark, golden).collect()}
    assert debts == {"house": (D(4000), D(196000)), "land": (D(700), D(49300))}
    by_month = {(r.liability, r.pay_month): r.paid for r in jobs.liability_by_month(spark, golden).collect()}
    assert by_month == {("house", "Janeiro"): D(2000), ("house", "Fevereiro"): D(2000), ("land", "Janeiro"): D(700)}


def test_reporting_months(spark, golden):
    assert [r.pay_month for r in jobs.default_month(spark, golden, AS_OF).collect()] == ["Janeiro"]
    assert [r.pay_month for r in jobs.evaluation_month(spark, golden, AS_OF).collect()] == ["Janeiro"]
    march = dt.date(2026, 3, 15)
    assert [r.pay_month for r in jobs.default_month(spark, golden, march).collect()] == ["Março"]
    assert [r.pay_month for r in jobs.evaluation_month(spark, golden, march).collect()] == ["Fevereiro"]


def test_selections(spark, golden):
    amounts = {r.page_id: (r.stored_amount, r.amount) for r in jobs.normalize_amounts(spark, golden).collect()}
    assert (amounts["1"], amounts["2"], amounts["20"]) == ((D(-8000), D(8000)), (D(2000), D(-2000)), (D(0), D(0)))
    assert {r.txn_id for r in jobs.filter_month(spark, golden, "Março").collect()} == {"17", "18", "19"}
    income = {r.txn_id: r.amount for r in jobs.real_income(spark, golden).collect()}
    assert income == {"1": D(8000), "8": D(80), "10": D(8000), "13": D(150), "21": D(20)}
    groups = sorted((r.position, r.macro_group) for r in jobs.expense_groups(spark, golden).collect())
    assert groups == [(1, "Despesas essenciais"), (2, "Gastos não essenciais"), (3, "Impostos e taxas"), (4, "Investimentos")]
    february = jobs.spend_drilldown(spark, golden, month="Fevereiro").collect()
    assert {r.category: r.total for r in february if r.level == "category"} == {"Moradia": D(2000), "Supermercado": D(120)}


def test_scorecard_and_year(spark, golden):
    months = by(jobs.monthly_scorecard(spark, golden).collect(), "pay_month")
    results = {m: (r.goal_met, r.overrun_groups, r.total_overrun) for m, r in months.items()}
    assert results == {"Janeiro": (True, 1, D("100.50")), "Fevereiro": (False, 0, D(0)), "Março": (False, 1, D(20))}
    year = jobs.ledger_year_summary(spark, golden).collect()[0]
    assert (year.months, year.deficit_months, year.income, year.spend, year.net_inv) == (3, 1, D(16230), D("5630.50"), D(-1200))
    assert (year.invested, year.free_cash, year.saved) == (D(1200), D("9399.50"), D("10599.50"))


def test_payees_over_the_year(spark, golden):
    trend = jobs.payee_trend(spark, golden).where("payee = 'Construtora'").collect()
    assert sorted((r.position, r.pay_month, r.total, r.cumulative) for r in trend) == [
        (1, "Janeiro", D(2000), D(2000)), (2, "Fevereiro", D(2000), D(4000))]
    assert [tuple(r) for r in jobs.recurring_payees(spark, golden).collect()] == [(1, "Construtora", 2, 3, D(2000))]


def test_open_installments(spark, golden):
    # 4 of 300 and 14 of 400, the last one 13 months after November 2026.
    rows = [tuple(r) for r in jobs.open_installment_commitment(spark, golden, AS_OF).collect()]
    assert rows == [(1, 2, 18, D(6800), 2027, 12, "Dezembro")]


def test_monthly_installments_equal_the_schedule(spark, golden):
    schedule = jobs.expand_installments(spark, golden, AS_OF).groupBy("proj_month_no").sum("amount").collect()
    monthly = jobs.monthly_installments(spark, golden, AS_OF)
    assert monthly.count() == 4 + 12
    assert dict(map(tuple, monthly.groupBy("proj_month_no").sum("cost").collect())) == dict(map(tuple, schedule))


def test_localized_money(spark, golden):
    text = by(jobs.localize_report(spark, golden).collect(), "pay_month")
    assert text["Janeiro"].income_text == "8.080,00"
    assert text["Janeiro"].rate_text == "63.6%"
    assert text["Março"].free_cash_text == "-520,00"
    assert text["Março"].invested_text == "0,00"


def test_refresh_dashboard(spark, golden, tmp_path):
    rows = jobs.refresh_dashboard(spark, golden, AS_OF, str(tmp_path / "reports")).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.report_month, row.eval_month, row.income, row.net_worth) == ("Janeiro", "Janeiro", D(8080), D(-239400))
    again = jobs.refresh_dashboard(spark, golden, AS_OF, str(tmp_path / "reports")).collect()
    assert again == rows


def test_incremental_refresh_equals_full(spark, golden, tmp_path):
    full = jobs.refresh_dashboard(spark, golden, AS_OF, str(tmp_path / "full")).collect()
    incremental = jobs.refresh_dashboard(spark, golden, AS_OF, str(tmp_path / "incremental"), incremental=True).collect()
    assert incremental == full
