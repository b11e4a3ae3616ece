"""Gold jobs: summaries over the accepted Silver rows of a folder of bank tables.

The Silver rules run lazily inside each job, so a summary reads the source tables
once and never sees a rejected row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import money_trails, segments, silver, summaries
from ledgerlake.plans.checks import EVENT_TIME_SQL, ISO_DATE_SQL, MONEY_SQL
from ledgerlake.sources.tables import read_bank, read_delivered, read_table


def _bank(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_bank(spark, root, list(names) if names else None)



def accepted_transacoes(spark: SparkSession, root: str) -> DataFrame:
    t = _bank(spark, root, "Contas", "Tipos_Transacao")
    return silver.silver_transacoes(read_delivered(spark, root, "Transacoes"), t["Contas"],
                                    t["Tipos_Transacao"])[0]


def accepted_clientes(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_clientes(read_table(spark, root, "Clientes"))[0]


def accepted_contas(spark: SparkSession, root: str) -> DataFrame:
    t = _bank(spark, root, "Contas", "Clientes", "Agencias")
    return silver.silver_contas(t["Contas"], t["Clientes"], t["Agencias"])[0]


def accepted_cartoes(spark: SparkSession, root: str) -> DataFrame:
    t = _bank(spark, root, "Cartoes", "Contas")
    return silver.silver_cartoes(t["Cartoes"], t["Contas"])[0]


def accepted_emprestimos(spark: SparkSession, root: str) -> DataFrame:
    t = _bank(spark, root, "Emprestimos", "Clientes")
    return silver.silver_emprestimos(t["Emprestimos"], t["Clientes"])[0]


# ---------------------------------------------------------------- Gold summaries

def balance_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return summaries.balance_by_customer(read_table(spark, root, "Clientes"), accepted_contas(spark, root))


def balance_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return summaries.balance_by_branch(read_table(spark, root, "Agencias"), accepted_contas(spark, root))


def money_out_by_account(spark: SparkSession, root: str) -> DataFrame:
    return summaries.money_out_by_account(accepted_transacoes(spark, root))


def money_in_by_account(spark: SparkSession, root: str) -> DataFrame:
    return summaries.money_in_by_account(accepted_transacoes(spark, root))


def net_flow_by_account(spark: SparkSession, root: str) -> DataFrame:
    return summaries.net_flow_by_account(accepted_contas(spark, root), accepted_transacoes(spark, root))


def loans_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return summaries.loans_by_customer(accepted_emprestimos(spark, root))


def customer_position(spark: SparkSession, root: str) -> DataFrame:
    return summaries.customer_position(
        read_table(spark, root, "Clientes"), accepted_contas(spark, root), accepted_cartoes(spark, root),
        accepted_emprestimos(spark, root), accepted_transacoes(spark, root))


def monthly_volume_by_type(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_volume_by_type(accepted_transacoes(spark, root),
                                            read_table(spark, root, "Tipos_Transacao"))


def daily_transaction_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.daily_transaction_counts(accepted_transacoes(spark, root))


def top_receiving_accounts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_receiving_accounts(accepted_transacoes(spark, root), 10)


def approx_daily_accounts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_daily_accounts(accepted_transacoes(spark, root))


def amount_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return summaries.amount_quantiles_by_type(accepted_transacoes(spark, root),
                                              read_table(spark, root, "Tipos_Transacao"))


def cross_branch_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transfers and money between each pair of branches, from accepted transfers."""
    return summaries.cross_branch_flows(accepted_transacoes(spark, root), read_table(spark, root, "Contas"))


def dormant_accounts(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Accepted accounts with no accepted transfer in or out during the last `days` days of data."""
    return summaries.dormant_accounts(accepted_transacoes(spark, root), accepted_contas(spark, root), days)


def loan_exposure_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Per branch: borrowers with an accepted account there, their accepted loans and principal."""
    return summaries.loan_exposure_by_branch(read_table(spark, root, "Agencias"), accepted_contas(spark, root),
                                             accepted_emprestimos(spark, root))


def balance_history_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted account and active day: the balance implied by the stored one plus accepted net flows."""
    return summaries.balance_history_by_day(accepted_contas(spark, root), accepted_transacoes(spark, root))


def circular_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Money that returns to its sender through two other accounts within three days."""
    return money_trails.circular_transfers(accepted_transacoes(spark, root))


def customer_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Customers in k groups of similar balance, borrowing and transfer activity, with the distance to their group's centre."""
    return segments.assign_segments(customer_position(spark, root), "Cliente_ID",
                                    ["total_balance", "total_principal", "transfers_out", "amount_out"], k)


def trace_funds(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that money of the first sender may have reached, with the transfer that first brought it."""
    return money_trails.trace_funds(accepted_transacoes(spark, root))


def transfer_risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer described by what its sender had done up to that moment."""
    return money_trails.transfer_risk_features(accepted_transacoes(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)
# Accepted Silver rows as CTEs, then one statement per summary; tests compare each with its job.

_ACCEPTED = f"""
WITH delivered AS (SELECT *, row_number() OVER () AS pos FROM transacoes),
last_version AS (
  SELECT * EXCLUDE (pos) FROM delivered
  QUALIFY row_number() OVER (PARTITION BY Transacao_ID ORDER BY pos DESC) = 1),
t AS (
  SELECT Transacao_ID, Conta_Origem_ID, Conta_Destino_ID, Tipo_Transacao_ID,
         {MONEY_SQL.format(c='Valor')} AS Valor, {EVENT_TIME_SQL.format(c='Data_Hora')} AS Data_Hora
  FROM last_version l
  WHERE NOT ((Valor IS NOT NULL AND {MONEY_SQL.format(c='Valor')} IS NULL)
             OR (Data_Hora IS NOT NULL AND {EVENT_TIME_SQL.format(c='Data_Hora')} IS NULL))
    AND (Conta_Origem_ID IS NULL OR EXISTS (SELECT 1 FROM contas c WHERE c.Conta_ID = l.Conta_Origem_ID))
    AND (Conta_Destino_ID IS NULL OR EXISTS (SELECT 1 FROM contas c WHERE c.Conta_ID = l.Conta_Destino_ID))
    AND (Tipo_Transacao_ID IS NULL
         OR EXISTS (SELECT 1 FROM tipos_transacao y WHERE y.Tipo_Transacao_ID = l.Tipo_Transacao_ID))),
a AS (
  SELECT Conta_ID, Cliente_ID, Agencia_ID, {MONEY_SQL.format(c='Saldo')} AS Saldo FROM contas k
  WHERE NOT (Saldo IS NOT NULL AND {MONEY_SQL.format(c='Saldo')} IS NULL)
    AND (Cliente_ID IS NULL OR EXISTS (SELECT 1 FROM clientes c WHERE c.Cliente_ID = k.Cliente_ID))
    AND (Agencia_ID IS NULL OR EXISTS (SELECT 1 FROM agencias g WHERE g.Agencia_ID = k.Agencia_ID))),
cards AS (
  SELECT Cartao_ID, Conta_ID FROM cartoes k
  WHERE Conta_ID IS NULL OR EXISTS (SELECT 1 FROM contas c WHERE c.Conta_ID = k.Conta_ID)),
loans AS (
  SELECT Emprestimo_ID, Cliente_ID, {MONEY_SQL.format(c='Valor_Contratado')} AS Valor_Contratado,
         TRY_CAST(Parcelas AS INTEGER) AS Parcelas, {ISO_DATE_SQL.format(c='Data_Contrato')} AS Data_Contrato
  FROM emprestimos e
  WHERE NOT ((Valor_Contratado IS NOT NULL AND {MONEY_SQL.format(c='Valor_Contratado')} IS NULL)
             OR (Parcelas IS NOT NULL AND TRY_CAST(Parcelas AS INTEGER) IS NULL)
             OR (Data_Contrato IS NOT NULL AND {ISO_DATE_SQL.format(c='Data_Contrato')} IS NULL))
    AND (Cliente_ID IS NULL OR EXISTS (SELECT 1 FROM clientes c WHERE c.Cliente_ID = e.Cliente_ID)))
"""

BALANCE_PER_CUSTOMER_SQL = _ACCEPTED + """
SELECT c.Cliente_ID, count(a.Conta_ID) AS accounts, CAST(sum(a.Saldo) AS DECIMAL(25,2)) AS total_balance,
       count(*) FILTER (WHERE a.Saldo < 0) AS negative_accounts
FROM (SELECT DISTINCT Cliente_ID FROM clientes) c LEFT JOIN a ON a.Cliente_ID = c.Cliente_ID
GROUP BY c.Cliente_ID
"""

BALANCE_PER_BRANCH_SQL = _ACCEPTED + """
SELECT g.Agencia_ID, any_value(g.Nome_Agencia) AS Nome_Agencia, any_value(g.Cidade) AS Cidade,
       count(a.Conta_ID) AS accounts, CAST(sum(a.Saldo) AS DECIMAL(25,2)) AS total_balance,
       count(*) FILTER (WHERE a.Saldo < 0) AS negative_accounts
FROM agencias g LEFT JOIN a ON a.Agencia_ID = g.Agencia_ID
GROUP BY g.Agencia_ID
"""

MONEY_SENT_PER_ACCOUNT_SQL = _ACCEPTED + """
SELECT Conta_Origem_ID AS Conta_ID, count(*) AS transfers, CAST(sum(Valor) AS DECIMAL(25,2)) AS total_out,
       min(Data_Hora) AS first_time, max(Data_Hora) AS last_time
FROM t WHERE Conta_Origem_ID IS NOT NULL GROUP BY 1
"""

MONEY_RECEIVED_PER_ACCOUNT_SQL = _ACCEPTED + """
SELECT Conta_Destino_ID AS Conta_ID, count(*) AS transfers, CAST(sum(Valor) AS DECIMAL(25,2)) AS total_in,
       min(Data_Hora) AS first_time, max(Data_Hora) AS last_time
FROM t WHERE Conta_Destino_ID IS NOT NULL GROUP BY 1
"""

NET_FLOW_PER_ACCOUNT_SQL = _ACCEPTED + """
SELECT Conta_ID, total_in, total_out, CAST(total_in - total_out AS DECIMAL(26,2)) AS net FROM (
  SELECT a.Conta_ID,
         CAST(coalesce((SELECT sum(Valor) FROM t WHERE t.Conta_Destino_ID = a.Conta_ID), 0) AS DECIMAL(25,2)) AS total_in,
         CAST(coalesce((SELECT sum(Valor) FROM t WHERE t.Conta_Origem_ID = a.Conta_ID), 0) AS DECIMAL(25,2)) AS total_out
  FROM a)
"""

LOANS_PER_BORROWER_SQL = _ACCEPTED + """
SELECT Cliente_ID, count(*) AS loans, CAST(sum(Valor_Contratado) AS DECIMAL(25,2)) AS total_principal,
       max(Parcelas) AS max_parcelas, max(Data_Contrato) AS last_contract
FROM loans WHERE Cliente_ID IS NOT NULL GROUP BY 1
"""

CUSTOMER_POSITION_SQL = _ACCEPTED + """
, per_account AS (
  SELECT a.Conta_ID, a.Cliente_ID, a.Saldo,
         (SELECT count(*) FROM cards k WHERE k.Conta_ID = a.Conta_ID) AS cards,
         (SELECT count(*) FROM t WHERE t.Conta_Origem_ID = a.Conta_ID) AS transfers_out,
         (SELECT sum(Valor) FROM t WHERE t.Conta_Origem_ID = a.Conta_ID) AS amount_out
  FROM a WHERE a.Cliente_ID IS NOT NULL)
SELECT c.Cliente_ID,
       count(p.Conta_ID) AS accounts, CAST(sum(p.Saldo) AS DECIMAL(25,2)) AS total_balance,
       coalesce(sum(p.cards), 0)::BIGINT AS cards,
       (SELECT count(*) FROM loans l WHERE l.Cliente_ID = c.Cliente_ID) AS loans,
       (SELECT CAST(sum(Valor_Contratado) AS DECIMAL(25,2)) FROM loans l WHERE l.Cliente_ID = c.Cliente_ID)
         AS total_principal,
       coalesce(sum(p.transfers_out), 0)::BIGINT AS transfers_out,
       CAST(sum(p.amount_out) AS DECIMAL(25,2)) AS amount_out
FROM (SELECT DISTINCT Cliente_ID FROM clientes) c LEFT JOIN per_account p ON p.Cliente_ID = c.Cliente_ID
GROUP BY c.Cliente_ID
"""

MONTHLY_VOLUME_PER_TYPE_SQL = _ACCEPTED + """
SELECT strftime(Data_Hora, '%Y-%m') AS month, t.Tipo_Transacao_ID, any_value(y.Descricao) AS Descricao,
       count(*) AS transfers, CAST(sum(Valor) AS DECIMAL(25,2)) AS total_value
FROM t LEFT JOIN tipos_transacao y ON y.Tipo_Transacao_ID = t.Tipo_Transacao_ID
WHERE Data_Hora IS NOT NULL GROUP BY 1, 2
"""

DAILY_COUNTS_SQL = _ACCEPTED + """
SELECT CAST(Data_Hora AS DATE) AS day, count(*) AS transfers, count(DISTINCT Conta_Origem_ID) AS senders,
       CAST(sum(Valor) AS DECIMAL(25,2)) AS total_value,
       count(*) FILTER (WHERE Conta_Origem_ID = Conta_Destino_ID) AS self_transfers
FROM t WHERE Data_Hora IS NOT NULL GROUP BY 1
"""

TOP_RECEIVERS_SQL = _ACCEPTED + """
, per AS (SELECT Conta_Destino_ID AS Conta_ID, count(*) AS transfers, sum(Valor) AS total_in
          FROM t WHERE Conta_Destino_ID IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_in DESC NULLS LAST, Conta_ID) AS INTEGER) AS rank, Conta_ID,
       transfers, CAST(total_in AS DECIMAL(25,2)) AS total_in,
       CAST(total_in AS DOUBLE) / CAST((SELECT sum(total_in) FROM per) AS DOUBLE) AS share
FROM per ORDER BY rank LIMIT 10
"""

CROSS_BRANCH_FLOWS_SQL = _ACCEPTED + """
SELECT strftime(t.Data_Hora, '%Y-%m') AS month, o.Agencia_ID AS from_branch, d.Agencia_ID AS to_branch,
       count(*) AS transfers, CAST(sum(t.Valor) AS DECIMAL(25,2)) AS total_value
FROM t JOIN contas o ON o.Conta_ID = t.Conta_Origem_ID JOIN contas d ON d.Conta_ID = t.Conta_Destino_ID
WHERE t.Data_Hora IS NOT NULL GROUP BY 1, 2, 3
"""

DORMANT_ACCOUNTS_SQL = _ACCEPTED + """
, act AS (
  SELECT acc AS Conta_ID, max(CAST(Data_Hora AS DATE)) AS last_activity FROM (
    SELECT Conta_Origem_ID AS acc, Data_Hora FROM t WHERE Data_Hora IS NOT NULL
    UNION ALL SELECT Conta_Destino_ID, Data_Hora FROM t WHERE Data_Hora IS NOT NULL)
  WHERE acc IS NOT NULL GROUP BY 1),
ref AS (SELECT max(CAST(Data_Hora AS DATE)) AS d FROM t)
SELECT a.Conta_ID, a.Cliente_ID, a.Agencia_ID, a.Saldo, act.last_activity,
       CAST(date_diff('day', act.last_activity, (SELECT d FROM ref)) AS INTEGER) AS days_inactive
FROM a LEFT JOIN act ON act.Conta_ID = a.Conta_ID
WHERE act.last_activity IS NULL OR act.last_activity <= (SELECT d FROM ref) - 90
"""

LOAN_EXPOSURE_PER_BRANCH_SQL = _ACCEPTED + """
, per_borrower AS (SELECT Cliente_ID, count(*) AS loans, sum(Valor_Contratado) AS principal
                   FROM loans WHERE Cliente_ID IS NOT NULL GROUP BY 1),
holdings AS (SELECT DISTINCT Cliente_ID, Agencia_ID FROM a WHERE Cliente_ID IS NOT NULL AND Agencia_ID IS NOT NULL),
per_branch AS (SELECT h.Agencia_ID, count(*) AS borrowers, sum(p.loans) AS loans,
                      CAST(sum(p.principal) AS DECIMAL(25,2)) AS total_principal
               FROM holdings h JOIN per_borrower p ON p.Cliente_ID = h.Cliente_ID GROUP BY 1)
SELECT b.Agencia_ID, coalesce(p.borrowers, 0) AS borrowers, coalesce(p.loans, 0) AS loans,
       coalesce(p.total_principal, 0) AS total_principal
FROM (SELECT DISTINCT Agencia_ID FROM agencias WHERE Agencia_ID IS NOT NULL) b
LEFT JOIN per_branch p ON p.Agencia_ID = b.Agencia_ID
"""

MONEY_CIRCLES_SQL = _ACCEPTED + """
, m AS (SELECT Transacao_ID AS id, Conta_Origem_ID AS s, Conta_Destino_ID AS r, Data_Hora AS at, Valor AS v
        FROM t WHERE Valor > 0 AND Data_Hora IS NOT NULL AND Conta_Origem_ID <> Conta_Destino_ID)
SELECT x.id AS first_id, y.id AS second_id, z.id AS third_id, x.s AS account_a, y.s AS account_b, z.s AS account_c,
       x.at AS started, z.at AS returned, x.v AS amount_sent, z.v AS amount_returned
FROM m x JOIN m y ON y.s = x.r AND y.at > x.at AND y.r <> x.s
         JOIN m z ON z.s = y.r AND z.r = x.s AND z.at > y.at AND z.at <= x.at + INTERVAL 72 HOUR
"""

SENDER_HABITS_SQL = _ACCEPTED + """
, sent AS (SELECT *, epoch_us(Data_Hora) AS us FROM t WHERE Conta_Origem_ID IS NOT NULL AND Data_Hora IS NOT NULL)
SELECT Transacao_ID, count(*) OVER earlier AS earlier_transfers, count(*) OVER last_24h AS transfers_24h,
       CAST(coalesce(sum(Valor) OVER last_24h, 0) AS DECIMAL(25,2)) AS amount_24h,
       (us - max(us) OVER earlier) / 1000000 AS seconds_since_last,
       CASE WHEN sum(Valor) OVER earlier > 0
            THEN CAST(Valor AS DOUBLE) / (CAST(sum(Valor) OVER earlier AS DOUBLE) / count(Valor) OVER earlier) END AS amount_ratio,
       CASE WHEN Conta_Destino_ID IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM sent e WHERE e.Conta_Origem_ID = sent.Conta_Origem_ID AND e.Conta_Destino_ID = sent.Conta_Destino_ID
                                AND e.us < sent.us) END AS new_receiver
FROM sent
WINDOW earlier AS (PARTITION BY Conta_Origem_ID ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_24h AS (PARTITION BY Conta_Origem_ID ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
"""

BALANCE_HISTORY_PER_DAY_SQL = _ACCEPTED + """
, legs AS (
  SELECT Conta_Destino_ID AS Conta_ID, CAST(Data_Hora AS DATE) AS day, Valor AS v_in, NULL AS v_out
  FROM t WHERE Data_Hora IS NOT NULL
  UNION ALL
  SELECT Conta_Origem_ID, CAST(Data_Hora AS DATE), NULL, Valor FROM t WHERE Data_Hora IS NOT NULL),
daily AS (SELECT Conta_ID, day, coalesce(CAST(sum(v_in) AS DECIMAL(25,2)), 0) AS money_in,
                 coalesce(CAST(sum(v_out) AS DECIMAL(25,2)), 0) AS money_out
          FROM legs WHERE Conta_ID IS NOT NULL GROUP BY 1, 2),
opening AS (SELECT Conta_ID, count(*) AS account_rows, CAST(sum(Saldo) AS DECIMAL(25,2)) AS opening_balance
            FROM a WHERE Conta_ID IS NOT NULL GROUP BY 1)
SELECT o.Conta_ID, d.day, o.account_rows, o.opening_balance, d.money_in, d.money_out,
       d.money_in - d.money_out AS net,
       o.opening_balance + sum(d.money_in - d.money_out) OVER (
         PARTITION BY o.Conta_ID ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM opening o JOIN daily d ON d.Conta_ID = o.Conta_ID
"""
