"""Check jobs over a folder of bank tables: filters, counts, keys, references, widths and conformance.

Each job takes (spark, folder), reads the tables it needs with their fixed runtime
schemas, and returns its result lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import conform, dedup, integrity, references, summaries
from ledgerlake.sources.literal import TRANSFER_TYPES, literal_dimension as declared_transfer_types
from ledgerlake.sources.tables import read_bank, read_delivered, read_table


def _bank(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_bank(spark, root, list(names) if names else None)



def filter_self_transfers(spark: SparkSession, root: str) -> DataFrame:
    return integrity.filter_self_transfers(read_table(spark, root, "Transacoes"))


def filter_negative_balances(spark: SparkSession, root: str) -> DataFrame:
    return integrity.filter_negative_balances(read_table(spark, root, "Contas"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return integrity.table_row_counts(_bank(spark, root))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.validation_report(_bank(spark, root))


def discover_references(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose values occur in a key column to 95 % at least, over all seven tables."""
    return references.discover_references(_bank(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(_bank(spark, root))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_counts(_bank(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_key(_bank(spark, root))


def check_unique_cpf(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(read_table(spark, root, "Clientes"), "CPF")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated non-NULL values in every column a table declares unique."""
    return integrity.check_declared_unique(_bank(spark, root))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Per table and converted column: how many stored values fail to convert to the declared type."""
    return conform.conversion_report(_bank(spark, root, *conform.CONVERSIONS_BY_TABLE))


def literal_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The four declared transfer types against the types used by transfers and the source lookup table."""
    t = _bank(spark, root, "Transacoes", "Tipos_Transacao")
    return integrity.transfer_type_coverage(t["Transacoes"], t["Tipos_Transacao"],
                                            declared_transfer_types(spark))


def duplicate_tax_ids_normalized(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_tax_ids_normalized(read_table(spark, root, "Clientes"))


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_by_key(read_table(spark, root, "Clientes"))


def check_column_widths(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_column_widths(_bank(spark, root, "Clientes", "Agencias", "Cartoes",
                                               "Tipos_Transacao"))


def card_leak_scan(spark: SparkSession, root: str) -> DataFrame:
    return integrity.card_leak_scan(read_table(spark, root, "Cartoes"))


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return integrity.quality_scorecard(_bank(spark, root))


# ---------------------------------------------------------------- conformance and dedup

def conform_transacoes(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_transacoes(read_table(spark, root, "Transacoes"))


def conform_clientes(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_clientes(read_table(spark, root, "Clientes"))


def conform_contas(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_contas(read_table(spark, root, "Contas"))


def conform_emprestimos(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_emprestimos(read_table(spark, root, "Emprestimos"))


def dedup_transacoes(spark: SparkSession, root: str) -> DataFrame:
    return dedup.drop_exact_copies(read_table(spark, root, "Transacoes"))


def transfer_corrections(spark: SparkSession, root: str) -> DataFrame:
    return dedup.transfer_corrections(read_delivered(spark, root, "Transacoes"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return summaries.late_arrival_profile(read_table(spark, root, "Transacoes"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)
# Each statement states the result of the job of the same name; tests compare the two.

# Strict event time: yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional 1-6 digit fraction.
EVENT_TIME_SQL = (r"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:"
                  r"[0-9]{{2}}(\.[0-9]{{1,6}})?$') THEN TRY_CAST({c} AS TIMESTAMP) END")
ISO_DATE_SQL = r"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) END"
MONEY_SQL = "TRY_CAST(round(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(15,2))"

SELF_TRANSFER_ROWS_SQL = "SELECT * FROM transacoes WHERE Conta_Origem_ID = Conta_Destino_ID"

NEGATIVE_BALANCE_ROWS_SQL = "SELECT * FROM contas WHERE Saldo < 0"

ROWS_PER_TABLE_SQL = """
SELECT 'Clientes' AS table_name, count(*) AS rows FROM clientes
UNION ALL SELECT 'Agencias', count(*) FROM agencias
UNION ALL SELECT 'Contas', count(*) FROM contas
UNION ALL SELECT 'Cartoes', count(*) FROM cartoes
UNION ALL SELECT 'Tipos_Transacao', count(*) FROM tipos_transacao
UNION ALL SELECT 'Transacoes', count(*) FROM transacoes
UNION ALL SELECT 'Emprestimos', count(*) FROM emprestimos
"""

VALIDATION_REPORT_SQL = """
SELECT table_name, 'row_count' AS "check", rows AS value, CAST(NULL AS BOOLEAN) AS passed FROM (
""" + ROWS_PER_TABLE_SQL + """)
UNION ALL SELECT 'Transacoes', 'self_transfers', n, n = 0 FROM
  (SELECT count(*) AS n FROM transacoes WHERE Conta_Origem_ID = Conta_Destino_ID)
UNION ALL SELECT 'Contas', 'negative_balances', n, n = 0 FROM
  (SELECT count(*) AS n FROM contas WHERE Saldo < 0)
"""

_RELATIONS = [
    ("Contas", "contas", "Conta_ID", "Cliente_ID", "Clientes", "clientes", "Cliente_ID"),
    ("Contas", "contas", "Conta_ID", "Agencia_ID", "Agencias", "agencias", "Agencia_ID"),
    ("Cartoes", "cartoes", "Cartao_ID", "Conta_ID", "Contas", "contas", "Conta_ID"),
    ("Transacoes", "transacoes", "Transacao_ID", "Conta_Origem_ID", "Contas", "contas", "Conta_ID"),
    ("Transacoes", "transacoes", "Transacao_ID", "Conta_Destino_ID", "Contas", "contas", "Conta_ID"),
    ("Transacoes", "transacoes", "Transacao_ID", "Tipo_Transacao_ID", "Tipos_Transacao", "tipos_transacao",
     "Tipo_Transacao_ID"),
    ("Emprestimos", "emprestimos", "Emprestimo_ID", "Cliente_ID", "Clientes", "clientes", "Cliente_ID"),
]

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, c.{ck} AS child_key, c.{cc} AS fk_value "
    f"FROM {cv} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pv} p WHERE p.{pc} = c.{cc})"
    for ct, cv, ck, cc, pt, pv, pc in _RELATIONS)

ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, "
    f"count(*) FILTER (WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pv} p WHERE p.{pc} = c.{cc})) "
    f"AS orphan_rows, count(*) FILTER (WHERE c.{cc} IS NULL) AS null_refs FROM {cv} c"
    for ct, cv, ck, cc, pt, pv, pc in _RELATIONS)

_KEYS = [("Clientes", "clientes", "Cliente_ID"), ("Agencias", "agencias", "Agencia_ID"),
         ("Contas", "contas", "Conta_ID"), ("Cartoes", "cartoes", "Cartao_ID"),
         ("Tipos_Transacao", "tipos_transacao", "Tipo_Transacao_ID"),
         ("Transacoes", "transacoes", "Transacao_ID"), ("Emprestimos", "emprestimos", "Emprestimo_ID")]

REPEATED_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS occurrences FROM {v} GROUP BY {k} "
    f"HAVING count(*) > 1 OR {k} IS NULL" for t, v, k in _KEYS)

REPEATED_CPF_SQL = "SELECT CPF, count(*) AS occurrences FROM clientes WHERE CPF IS NOT NULL GROUP BY CPF HAVING count(*) > 1"

REPEATED_NORMALIZED_CPF_SQL = """
SELECT replace(replace(CPF, '.', ''), '-', '') AS cpf_norm, count(*) AS occurrences,
       min(Cliente_ID) AS first_cliente_id, list(DISTINCT Cliente_ID ORDER BY Cliente_ID) AS cliente_ids
FROM clientes WHERE CPF IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

FIRST_CUSTOMER_PER_CPF_SQL = """
SELECT Cliente_ID, Nome, CPF, Data_Nascimento FROM (
  SELECT *, row_number() OVER (PARTITION BY replace(replace(CPF, '.', ''), '-', '') ORDER BY Cliente_ID) AS rn
  FROM clientes WHERE CPF IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM clientes WHERE CPF IS NULL
"""

_WIDTHS = [("Clientes", "clientes", "Nome", 100), ("Clientes", "clientes", "CPF", 11),
           ("Agencias", "agencias", "Nome_Agencia", 50), ("Agencias", "agencias", "Cidade", 50),
           ("Cartoes", "cartoes", "Numero_Cartao_Mascarado", 20), ("Cartoes", "cartoes", "Tipo_Cartao", 20),
           ("Tipos_Transacao", "tipos_transacao", "Descricao", 50)]

OVERLONG_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS width, "
    f"count(*) FILTER (WHERE length({c}) > {w}) AS too_long, CAST(max(length({c})) AS INTEGER) AS max_length "
    f"FROM {v}" for t, v, c, w in _WIDTHS)

UNMASKED_CARDS_SQL = r"""
SELECT Cartao_ID, Conta_ID,
       CASE WHEN regexp_matches(regexp_replace(Numero_Cartao_Mascarado, '[ -]', '', 'g'), '^[0-9]{13,19}$')
            THEN 'full_number' ELSE 'other' END AS leak_kind,
       '**** **** **** ' || right(Numero_Cartao_Mascarado, 4) AS remasked
FROM cartoes
WHERE Numero_Cartao_Mascarado IS NOT NULL
  AND NOT regexp_matches(Numero_Cartao_Mascarado, '^\*\*\*\* \*\*\*\* \*\*\*\* [0-9]{4}$')
"""

CONFORMED_TRANSFERS_SQL = f"""
SELECT Transacao_ID, Conta_Origem_ID, Conta_Destino_ID, Tipo_Transacao_ID,
       {MONEY_SQL.format(c='Valor')} AS Valor, {EVENT_TIME_SQL.format(c='Data_Hora')} AS Data_Hora,
       NOT ((Valor IS NOT NULL AND {MONEY_SQL.format(c='Valor')} IS NULL)
            OR (Data_Hora IS NOT NULL AND {EVENT_TIME_SQL.format(c='Data_Hora')} IS NULL)) AS conform_ok
FROM transacoes
"""

CONFORMED_CUSTOMERS_SQL = f"""
SELECT Cliente_ID, Nome, CPF, {ISO_DATE_SQL.format(c='Data_Nascimento')} AS Data_Nascimento,
       NOT (Data_Nascimento IS NOT NULL AND {ISO_DATE_SQL.format(c='Data_Nascimento')} IS NULL) AS conform_ok
FROM clientes
"""

CONFORMED_ACCOUNTS_SQL = f"""
SELECT Conta_ID, Cliente_ID, Agencia_ID, {MONEY_SQL.format(c='Saldo')} AS Saldo,
       NOT (Saldo IS NOT NULL AND {MONEY_SQL.format(c='Saldo')} IS NULL) AS conform_ok
FROM contas
"""

CONFORMED_LOANS_SQL = f"""
SELECT Emprestimo_ID, Cliente_ID, {MONEY_SQL.format(c='Valor_Contratado')} AS Valor_Contratado,
       TRY_CAST(Parcelas AS INTEGER) AS Parcelas, {ISO_DATE_SQL.format(c='Data_Contrato')} AS Data_Contrato,
       NOT ((Valor_Contratado IS NOT NULL AND {MONEY_SQL.format(c='Valor_Contratado')} IS NULL)
            OR (Parcelas IS NOT NULL AND TRY_CAST(Parcelas AS INTEGER) IS NULL)
            OR (Data_Contrato IS NOT NULL AND {ISO_DATE_SQL.format(c='Data_Contrato')} IS NULL)) AS conform_ok
FROM emprestimos
"""

REPEATED_UNIQUE_VALUES_SQL = """
SELECT 'Clientes' AS table_name, 'CPF' AS column_name, CPF AS value, count(*) AS occurrences
FROM clientes WHERE CPF IS NOT NULL GROUP BY CPF HAVING count(*) > 1
"""

_CONVERTED = [("Transacoes", "transacoes", "Valor", MONEY_SQL), ("Transacoes", "transacoes", "Data_Hora", EVENT_TIME_SQL),
              ("Clientes", "clientes", "Data_Nascimento", ISO_DATE_SQL), ("Contas", "contas", "Saldo", MONEY_SQL),
              ("Emprestimos", "emprestimos", "Valor_Contratado", MONEY_SQL),
              ("Emprestimos", "emprestimos", "Parcelas", "TRY_CAST({c} AS INTEGER)"),
              ("Emprestimos", "emprestimos", "Data_Contrato", ISO_DATE_SQL)]

UNCONVERTIBLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {conv.format(c=c)} IS NULL) AS unconvertible FROM {view}"
    for name, view, c, conv in _CONVERTED)

DECLARED_TYPES_VALUES = ", ".join(f"({i}, '{d}')" for i, d in TRANSFER_TYPES)

TRANSFER_TYPE_COVERAGE_SQL = f"""
WITH declared(Tipo_Transacao_ID, Descricao) AS (VALUES {DECLARED_TYPES_VALUES}),
used AS (SELECT Tipo_Transacao_ID, count(*) AS transfers FROM transacoes GROUP BY 1),
agrees AS (SELECT DISTINCT s.Tipo_Transacao_ID FROM tipos_transacao s
           JOIN declared d ON d.Tipo_Transacao_ID = s.Tipo_Transacao_ID AND d.Descricao = s.Descricao)
SELECT coalesce(d.Tipo_Transacao_ID, u.Tipo_Transacao_ID) AS Tipo_Transacao_ID, d.Descricao,
       coalesce(u.transfers, 0) AS transfers,
       coalesce(d.Tipo_Transacao_ID IN (SELECT Tipo_Transacao_ID FROM agrees), false) AS source_agrees
FROM declared d FULL OUTER JOIN used u ON u.Tipo_Transacao_ID = d.Tipo_Transacao_ID
"""

DISTINCT_TRANSFER_ROWS_SQL = "SELECT DISTINCT * FROM transacoes"

CORRECTED_TRANSFERS_SQL = """
WITH delivered AS (SELECT *, row_number() OVER () AS pos FROM transacoes),
versions AS (
  SELECT Transacao_ID, Conta_Origem_ID, Conta_Destino_ID, Tipo_Transacao_ID, Valor, Data_Hora, count(*) AS n
  FROM delivered GROUP BY ALL)
SELECT v.Transacao_ID, v.versions, v.deliveries,
       f.Valor AS first_valor, f.Data_Hora AS first_data_hora, l.Valor AS last_valor, l.Data_Hora AS last_data_hora
FROM (SELECT Transacao_ID, count(*) AS versions, sum(n) AS deliveries FROM versions GROUP BY 1 HAVING count(*) > 1) v
JOIN (SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY Transacao_ID ORDER BY pos) = 1) f
  USING (Transacao_ID)
JOIN (SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY Transacao_ID ORDER BY pos DESC) = 1) l
  USING (Transacao_ID)
"""

LATENESS_DISTRIBUTION_SQL = f"""
WITH counted AS (
  SELECT Transacao_ID, CAST({EVENT_TIME_SQL.format(c='Data_Hora')} AS DATE) AS d
  FROM (SELECT DISTINCT * FROM transacoes)),
valid AS (SELECT * FROM counted WHERE d IS NOT NULL),
marked AS (
  SELECT d, max(d) OVER (ORDER BY Transacao_ID RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark
  FROM valid)
SELECT CAST(mark - d AS INTEGER) AS lag_days, count(*) AS rows,
       count(*) / (SELECT count(*) FROM valid) AS share
FROM marked GROUP BY 1
"""

QUALITY_SCORECARD_SQL = (
    "WITH " + ",\n".join(
        f"""{v}_line AS (
  SELECT '{t}' AS table_name, count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {v})) AS copies,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {v}))
           - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {v})) AS key_conflicts,
         {{orphan_{v}}} AS orphan_rows, {{null_{v}}} AS null_refs, {{bad_{v}}} AS bad_values
  FROM {v} t)""" for t, v, k in _KEYS)
    + "\n" + "\nUNION ALL ".join(f"SELECT * FROM {v}_line" for _, v, _ in _KEYS)
)


def _scorecard_sql() -> str:
    fills = {}
    for _, v, _ in _KEYS:
        rels = [r for r in _RELATIONS if r[1] == v]
        if rels:
            orphan = " OR ".join(
                f"(t.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pv} p WHERE p.{pc} = t.{cc}))"
                for _, _, _, cc, _, pv, pc in rels)
            nulls = " OR ".join(f"t.{cc} IS NULL" for _, _, _, cc, _, _, _ in rels)
            fills[f"orphan_{v}"] = f"count(*) FILTER (WHERE {orphan})"
            fills[f"null_{v}"] = f"count(*) FILTER (WHERE {nulls})"
        else:
            fills[f"orphan_{v}"] = "0"
            fills[f"null_{v}"] = "0"
        fills[f"bad_{v}"] = "0"
    bad = {
        "transacoes": f"(t.Valor IS NOT NULL AND {MONEY_SQL.format(c='t.Valor')} IS NULL) OR "
                      f"(t.Data_Hora IS NOT NULL AND {EVENT_TIME_SQL.format(c='t.Data_Hora')} IS NULL)",
        "clientes": f"t.Data_Nascimento IS NOT NULL AND {ISO_DATE_SQL.format(c='t.Data_Nascimento')} IS NULL",
        "contas": f"t.Saldo IS NOT NULL AND {MONEY_SQL.format(c='t.Saldo')} IS NULL",
        "emprestimos": f"(t.Valor_Contratado IS NOT NULL AND {MONEY_SQL.format(c='t.Valor_Contratado')} IS NULL) OR "
                       f"(t.Parcelas IS NOT NULL AND TRY_CAST(t.Parcelas AS INTEGER) IS NULL) OR "
                       f"(t.Data_Contrato IS NOT NULL AND {ISO_DATE_SQL.format(c='t.Data_Contrato')} IS NULL)",
    }
    for v, cond in bad.items():
        fills[f"bad_{v}"] = f"count(*) FILTER (WHERE {cond})"
    return QUALITY_SCORECARD_SQL.format(**fills)


QUALITY_SCORECARD_SQL = _scorecard_sql()
