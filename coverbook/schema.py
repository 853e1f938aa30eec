"""Table names, schemas and canonical labels for a book.

Names and labels are in Portuguese, as in the insurer's source systems.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIME = TimestampNTZType()

CUSTOMERS = "clientes"
POLICIES = "apolices"
CLAIMS = "sinistros"
PAYMENTS = "pagamentos"
POLICY_CHANGES = "apolices_movimentos"
CLAIM_CHANGES = "sinistros_movimentos"
CSV_LINES = "linhas_csv"
INQUIRIES = "investigacoes"

CORE_TABLES = (CUSTOMERS, POLICIES, CLAIMS, PAYMENTS)
PARENT_TABLES = {POLICIES: CUSTOMERS, CLAIMS: POLICIES, PAYMENTS: POLICIES}

# The canonical spelling of every label. Reports match these exactly.
STATES = ("SP", "RJ", "MG", "RS", "PR", "BA", "PE", "CE")
SEGMENTS = ("PF", "PJ")
LINES = ("Auto", "Vida", "Residencial", "Saúde", "Empresarial")
CAUSES = (
    "Colisão",
    "Furto/Roubo",
    "Incêndio",
    "Danos naturais",
    "Invalidez",
    "Falecimento",
    "Danos elétricos",
)
ACTIVE = "Ativa"
CANCELLED = "Cancelada"
EXPIRED = "Vencida"
PAID = "Pago"
UNDER_REVIEW = "Em análise"
DENIED = "Negado"
ON_APPEAL = "Em recurso"
LATE, DEFAULTED = "Atrasado", "Inadimplente"
POLICY_STATUSES = (ACTIVE, CANCELLED, EXPIRED)
CLAIM_STATUSES = (PAID, UNDER_REVIEW, DENIED, ON_APPEAL)
PAYMENT_STATUSES = (PAID, LATE, DEFAULTED)
DELETE = "D"
FRAUD = "Fraude"

LOWEST_SCORE, HIGHEST_SCORE = 1, 10

# The plausible (min, max) range of each amount and duration, by table and column.
VALUE_RANGES = {
    POLICIES: {
        "premio_anual": (500, 15_000),
        "importancia_segurada": (10_000, 800_000),
    },
    CLAIMS: {"valor_reclamado": (500, 200_000), "dias_resolucao": (1, 365)},
    PAYMENTS: {"valor": (50, 1_500)},
}


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_POLICY_COLUMNS = {
    "apolice_id": INTEGER,
    "cliente_id": INTEGER,
    "ramo": TEXT,
    "premio_anual": MONEY,
    "importancia_segurada": MONEY,
    "data_inicio": DATE,
    "status": TEXT,
    "data_fim": DATE,
}
_CLAIM_COLUMNS = {
    "sinistro_id": INTEGER,
    "apolice_id": INTEGER,
    "causa": TEXT,
    "valor_reclamado": MONEY,
    "data_ocorrencia": DATE,
    "status": TEXT,
    "dias_resolucao": INTEGER,
    "valor_pago": MONEY,
}

SCHEMAS = {
    CUSTOMERS: _struct(
        cliente_id=INTEGER,
        nome=TEXT,
        estado=TEXT,
        segmento=TEXT,
        data_cadastro=DATE,
        score_risco=INTEGER,
    ),
    POLICIES: _struct(**_POLICY_COLUMNS),
    CLAIMS: _struct(**_CLAIM_COLUMNS),
    PAYMENTS: _struct(
        pagamento_id=INTEGER,
        apolice_id=INTEGER,
        valor=MONEY,
        data_vencimento=DATE,
        status=TEXT,
    ),
    POLICY_CHANGES: _struct(
        movimento_id=INTEGER,
        operacao=TEXT,
        **_POLICY_COLUMNS,
        alterado_em=TIME,
        recebido_em=TIME,
    ),
    CLAIM_CHANGES: _struct(
        movimento_id=INTEGER, **_CLAIM_COLUMNS, alterado_em=TIME, recebido_em=TIME
    ),
    CSV_LINES: _struct(
        linha_id=INTEGER, tabela=TEXT, arquivo=TEXT, numero=INTEGER, texto=TEXT
    ),
    INQUIRIES: _struct(
        investigacao_id=INTEGER,
        sinistro_id=INTEGER,
        data_abertura=DATE,
        data_conclusao=DATE,
        resultado=TEXT,
    ),
}


def key(table: str) -> str:
    """Return the name of the table's primary key, which is its first column."""
    return SCHEMAS[table].names[0]


def parent_key(table: str) -> str:
    """Return the name of the foreign key that references the parent table."""
    return key(PARENT_TABLES[table])
