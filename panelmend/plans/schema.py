"""Columns, types and valid ranges of the credit records."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()

# The 28 columns of a record, in file order: raw name, name in the cleaned panel, and cleaned type.
COLUMNS = (
    ("id", "id", TEXT),
    ("customer_id", "id_do_cliente", TEXT),
    ("month_name", "mes", TEXT),
    ("full_name", "nome", TEXT),
    ("age", "idade", WHOLE),
    ("ssn", "ssn", TEXT),
    ("occupation", "profissao", TEXT),
    ("annual_income", "renda_anual", REAL),
    ("monthly_inhand_salary", "salario_liquido_mensal", REAL),
    ("num_bank_accounts", "numero_de_contas_bancarias", WHOLE),
    ("num_credit_card", "numero_de_cartoes_de_credito", WHOLE),
    ("interest_rate", "taxa_de_juros", REAL),
    ("num_of_loan", "numero_de_emprestimos", WHOLE),
    ("type_of_loan", "tipo_de_emprestimo", TEXT),
    ("delay_from_due_date", "atraso_na_data_de_vencimento", WHOLE),
    ("num_of_delayed_payment", "numero_de_pagamentos_atrasados", WHOLE),
    ("changed_credit_limit", "quantidade_de_mudancas_de_limite", WHOLE),
    ("num_credit_inquiries", "numero_de_consultas_de_credito", WHOLE),
    ("credit_mix", "tipos_de_creditos", TEXT),
    ("outstanding_debt", "saldo_devedor", REAL),
    ("credit_utilization_ratio", "taxa_de_utilizacao_de_credito", REAL),
    ("credit_history_age", "tempo_de_uso_de_credito_em_meses", WHOLE),
    ("payment_of_min_amount", "pagamento_do_valor_minimo", WHOLE),
    ("total_emi_per_month", "valor_total_em_parcelas_mensais", REAL),
    ("amount_invested_monthly", "valor_total_investido_mensalmente", REAL),
    ("payment_behaviour", "comportamento_de_pagamento", TEXT),
    ("monthly_balance", "saldo_mensal", REAL),
    ("credit_score", "pontuacao_de_credito", TEXT),
)
RAW_COLUMNS = tuple(raw for raw, _, _ in COLUMNS)
PANEL_COLUMNS = tuple(name for _, name, _ in COLUMNS)
PANEL_NAMES = dict(zip(RAW_COLUMNS, PANEL_COLUMNS))

# Maps each raw column to its lowercased header in the downloaded CSV files.
HEADER_NAMES = {raw: raw for raw in RAW_COLUMNS} | {
    "month_name": "month",
    "full_name": "name",
}

# English aliases for the panel's column names.
CUSTOMER = PANEL_NAMES["customer_id"]
AGE = PANEL_NAMES["age"]
INCOME = PANEL_NAMES["annual_income"]
SALARY = PANEL_NAMES["monthly_inhand_salary"]
ACCOUNTS = PANEL_NAMES["num_bank_accounts"]
CARDS = PANEL_NAMES["num_credit_card"]
RATE = PANEL_NAMES["interest_rate"]
LOANS = PANEL_NAMES["num_of_loan"]
LOAN_TYPE = PANEL_NAMES["type_of_loan"]
DELAY = PANEL_NAMES["delay_from_due_date"]
LATE_PAYMENTS = PANEL_NAMES["num_of_delayed_payment"]
LIMIT_CHANGE = PANEL_NAMES["changed_credit_limit"]
INQUIRIES = PANEL_NAMES["num_credit_inquiries"]
CREDIT_MIX = PANEL_NAMES["credit_mix"]
DEBT = PANEL_NAMES["outstanding_debt"]
UTILISATION = PANEL_NAMES["credit_utilization_ratio"]
CREDIT_HISTORY = PANEL_NAMES["credit_history_age"]
MINIMUM_PAID = PANEL_NAMES["payment_of_min_amount"]
INSTALMENT = PANEL_NAMES["total_emi_per_month"]
INVESTMENT = PANEL_NAMES["amount_invested_monthly"]
BEHAVIOUR = PANEL_NAMES["payment_behaviour"]
BALANCE = PANEL_NAMES["monthly_balance"]
SCORE = PANEL_NAMES["credit_score"]

SCORE_CLASSES = ("Good", "Standard", "Poor")

# Composite key of source extract and row number. Sorting by it gives file order, with `test` first.
ROW_ID = ("src", "row_no")
CALENDAR_ORDER = ("month_no", *ROW_ID)

# Inclusive bounds of plausible values, by raw column.
VALID_RANGES = {
    "age": (0, 56),
    "num_credit_card": (0, 10),
    "num_of_delayed_payment": (0, 28),
}

# The two silver tables and their columns, in published order.
PERSONAL_TABLE = "dados_pessoais"
PERSONAL_COLUMNS = ("id_do_cliente", "nome", "idade", "ssn", "profissao")
BANKING_TABLE = "dados_bancarios"
BANKING_COLUMNS = (
    "id_do_cliente",
    "id",
    "mes",
    "renda_anual",
    "salario_liquido_mensal",
    "saldo_mensal",
    "taxa_de_juros",
    "numero_de_emprestimos",
    "tipo_de_emprestimo",
    "atraso_na_data_de_vencimento",
    "numero_de_pagamentos_atrasados",
    "quantidade_de_mudancas_de_limite",
    "numero_de_consultas_de_credito",
    "tipos_de_creditos",
    "saldo_devedor",
    "taxa_de_utilizacao_de_credito",
    "tempo_de_uso_de_credito_em_meses",
    "pagamento_do_valor_minimo",
    "valor_total_em_parcelas_mensais",
    "valor_total_investido_mensalmente",
    "comportamento_de_pagamento",
    "pontuacao_de_credito",
    "numero_de_contas_bancarias",
    "numero_de_cartoes_de_credito",
)

_RAW_FIELDS = [StructField(raw, TEXT) for raw in RAW_COLUMNS]

TRAIN_SCHEMA = StructType([StructField("row_no", WHOLE), *_RAW_FIELDS])
TEST_SCHEMA = StructType(
    [field for field in TRAIN_SCHEMA if field.name != "credit_score"]
)
UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", WHOLE),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *_RAW_FIELDS,
    ]
)
LINES_SCHEMA = StructType(
    [
        StructField("line_id", WHOLE),
        StructField("download_date", DateType()),
        StructField("file_name", TEXT),
        StructField("line_text", TEXT),
    ]
)
EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", WHOLE),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", WHOLE),
        StructField("value", REAL),
    ]
)
PANEL_SCHEMA = StructType(
    [
        StructField("src", TEXT),
        StructField("row_no", WHOLE),
        *[StructField(name, dtype) for _, name, dtype in COLUMNS],
    ]
)
PERSONAL_SCHEMA = StructType([PANEL_SCHEMA[name] for name in PERSONAL_COLUMNS])
BANKING_SCHEMA = StructType([PANEL_SCHEMA[name] for name in BANKING_COLUMNS])
SILVER_SCHEMAS = {PERSONAL_TABLE: PERSONAL_SCHEMA, BANKING_TABLE: BANKING_SCHEMA}
