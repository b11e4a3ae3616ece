"""Table specifications of the bank schema: names, runtime schemas, keys, references and widths.

Operators take these specs instead of hard-coding columns, so the same checks and
loads run on any table described this way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """One source table: its name as the source spells it, the file stem and runtime schema."""

    name: str
    stem: str
    schema: StructType
    widths: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key is the first column."""
        return self.schema.fieldNames()[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class Relation:
    """A declared foreign key: child.child_column references parent.parent_column."""

    child: str
    child_column: str
    parent: str
    parent_column: str


# Runtime schemas, in source column order; declared VARCHAR widths per text column.
CLIENTES = TableSpec(
    "Clientes",
    "clientes",
    _schema(("Cliente_ID", LongType()), ("Nome", StringType()), ("CPF", StringType()),
            ("Data_Nascimento", StringType())),
    {"Nome": 100, "CPF": 11},
    ("CPF",),
)
AGENCIAS = TableSpec(
    "Agencias",
    "agencias",
    _schema(("Agencia_ID", LongType()), ("Nome_Agencia", StringType()), ("Cidade", StringType())),
    {"Nome_Agencia": 50, "Cidade": 50},
)
CONTAS = TableSpec(
    "Contas",
    "contas",
    _schema(("Conta_ID", LongType()), ("Cliente_ID", LongType()), ("Agencia_ID", LongType()),
            ("Saldo", DoubleType())),
)
CARTOES = TableSpec(
    "Cartoes",
    "cartoes",
    _schema(("Cartao_ID", LongType()), ("Conta_ID", LongType()),
            ("Numero_Cartao_Mascarado", StringType()), ("Tipo_Cartao", StringType())),
    {"Numero_Cartao_Mascarado": 20, "Tipo_Cartao": 20},
)
TIPOS_TRANSACAO = TableSpec(
    "Tipos_Transacao",
    "tipos_transacao",
    _schema(("Tipo_Transacao_ID", LongType()), ("Descricao", StringType())),
    {"Descricao": 50},
)
TRANSACOES = TableSpec(
    "Transacoes",
    "transacoes",
    _schema(("Transacao_ID", LongType()), ("Conta_Origem_ID", LongType()),
            ("Conta_Destino_ID", LongType()), ("Tipo_Transacao_ID", LongType()),
            ("Valor", DoubleType()), ("Data_Hora", StringType())),
)
EMPRESTIMOS = TableSpec(
    "Emprestimos",
    "emprestimos",
    _schema(("Emprestimo_ID", LongType()), ("Cliente_ID", LongType()),
            ("Valor_Contratado", DoubleType()), ("Parcelas", LongType()),
            ("Data_Contrato", StringType())),
)

# The seven tables in load order.
BANK_TABLES: tuple[TableSpec, ...] = (
    CLIENTES, AGENCIAS, CONTAS, CARTOES, TIPOS_TRANSACAO, TRANSACOES, EMPRESTIMOS,
)
BY_NAME: dict[str, TableSpec] = {spec.name: spec for spec in BANK_TABLES}

# The seven declared foreign keys, in report order.
RELATIONS: tuple[Relation, ...] = (
    Relation("Contas", "Cliente_ID", "Clientes", "Cliente_ID"),
    Relation("Contas", "Agencia_ID", "Agencias", "Agencia_ID"),
    Relation("Cartoes", "Conta_ID", "Contas", "Conta_ID"),
    Relation("Transacoes", "Conta_Origem_ID", "Contas", "Conta_ID"),
    Relation("Transacoes", "Conta_Destino_ID", "Contas", "Conta_ID"),
    Relation("Transacoes", "Tipo_Transacao_ID", "Tipos_Transacao", "Tipo_Transacao_ID"),
    Relation("Emprestimos", "Cliente_ID", "Clientes", "Cliente_ID"),
)


def relations_of(child: str) -> list[Relation]:
    return [r for r in RELATIONS if r.child == child]
