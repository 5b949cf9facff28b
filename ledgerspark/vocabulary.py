"""Fixed vocabulary of the ledgers: month labels, expense groups and labels with a meaning.

Labels are data typed by users in Portuguese and are matched exactly (case, accents,
spaces and Unicode form all matter), so they are kept verbatim here.
"""

from __future__ import annotations

# Payment-month labels in calendar order; the position (1-based) is the month number.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Default taxonomy: category label -> expense group. Anything else belongs to FALLBACK_GROUP.
DEFAULT_TAXONOMY = {
    "Remuneração": "Rendas", "Cashback": "Rendas", "Rendimento": "Rendas", "Adicional": "Rendas",
    "Moradia": "Despesas essenciais", "Contas residenciais": "Despesas essenciais",
    "Supermercado": "Despesas essenciais", "Transporte": "Despesas essenciais",
    "TV / Internet / Telefone": "Despesas essenciais", "Pets": "Despesas essenciais",
    "Filhos": "Despesas essenciais", "Medicamentos": "Despesas essenciais",
    "Plano de saúde": "Despesas essenciais", "Nutrição e atividade física": "Despesas essenciais",
    "Cuidados médicos ou psicológicos": "Despesas essenciais", "Trabalho": "Despesas essenciais",
    "Educação": "Despesas essenciais", "Previdência": "Despesas essenciais",
    "Reforma": "Gastos não essenciais", "Bares / Restaurantes / Delivery": "Gastos não essenciais",
    "Móveis e eletrodomésticos": "Gastos não essenciais", "Decoração e jardinagem": "Gastos não essenciais",
    "Eletrônicos": "Gastos não essenciais", "Vestuário": "Gastos não essenciais",
    "Estética": "Gastos não essenciais", "Lazer": "Gastos não essenciais",
    "Presentes": "Gastos não essenciais", "Doações": "Gastos não essenciais",
    "Viagens": "Gastos não essenciais", "Imóveis": "Investimentos", "Renda fixa": "Investimentos",
    "Imposto de renda": "Impostos e taxas", "Impostos municipais": "Impostos e taxas",
    "Taxas bancárias": "Impostos e taxas",
}

FALLBACK_GROUP = "Outros"
INCOME_GROUP = "Rendas"
INVESTMENT_GROUP = "Investimentos"
ESSENTIALS_GROUP = "Despesas essenciais"
DISCRETIONARY_GROUP = "Gastos não essenciais"
TAXES_GROUP = "Impostos e taxas"

# The three groups that carry a monthly spending cap, in the order reports list them.
CAPPED_GROUPS = [ESSENTIALS_GROUP, DISCRETIONARY_GROUP, TAXES_GROUP]

# Text defaults of the page properties.
MISSING_TEXT = "N/A"
UNTITLED = "Sem Título"
DEFAULT_OWNER_NAME = "Usuario"

# Card-bill payments: the exact label, and the lower-case phrase that marks any spelling of it.
CARD_BILL_LABEL = "Pagamento de cartão"
CARD_BILL_PHRASE = "pagamento de cartão"
# Lower-case fragment that excludes a category from cost analysis.
INVESTMENT_FRAGMENT = "investiment"
# Lower-case fragments of a payee that is a card rather than a third party.
CARD_PAYEE_FRAGMENTS = ["cartão", "cartao"]

# Categories that move the fixed-income asset balance.
YIELD_CATEGORY = "Rendimento"
FIXED_INCOME_CATEGORY = "Renda fixa"

# Debts paid through the ledger: liability -> the category whose outflows pay it.
LIABILITY_CATEGORIES = {"house": "Moradia", "land": "Imóveis"}

# Segment labels of the cash allocation and of the budget split.
LEFTOVER_SEGMENT = "Sobra na Conta"
INVESTED_SEGMENT = "Investimentos"
COSTS_SEGMENT = "Custos"
WITHIN_CAP_SEGMENT = "Gasto dentro da meta"
ROOM_SEGMENT = "Folga (Disponível)"
OVERRUN_SEGMENT = "Estouro"

# Wording of the variance labels.
BELOW_TARGET = "Abaixo da meta"
ABOVE_TARGET = "Acima da meta"
SURPLUS = "Sobra"
OVERRUN = "Estouro"
CURRENCY_PREFIX = "R$ "

# Installment labels with more remaining installments than this are skipped and reported.
MAX_REMAINING_INSTALLMENTS = 1200
