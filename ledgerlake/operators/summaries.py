"""Gold summaries over accepted Silver rows: balances, flows, loans, volumes and arrival lateness.

Every summary aggregates each input to its own grain before joining, so counts never
multiply, and relies on partial (map-side) aggregation so a hot account such as a
collection account that receives a tenth of all transfers costs one row per task
before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import parse_event_time
from ledgerlake.session import checked_join, stored_table

MONEY_SUM = "decimal(25,2)"


def _money_sum(column: str) -> F.Column:
    return F.sum(column).cast(MONEY_SUM)


def _count() -> F.Column:
    return F.count(F.lit(1))


def balance_by_customer(clientes: DataFrame, contas: DataFrame) -> DataFrame:
    """Per distinct customer: accepted accounts, their total balance and negative-balance count."""
    per = (contas.where(F.col("Cliente_ID").isNotNull()).groupBy("Cliente_ID")
           .agg(_count().alias("accounts"), _money_sum("Saldo").alias("total_balance"),
                F.count_if(F.col("Saldo") < 0).alias("negative_accounts")))
    customers = clientes.select("Cliente_ID").distinct()
    return customers.join(per, "Cliente_ID", "left").select(
        "Cliente_ID", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        "total_balance", F.coalesce("negative_accounts", F.lit(0)).cast("bigint").alias("negative_accounts"))


def balance_by_branch(agencias: DataFrame, contas: DataFrame) -> DataFrame:
    """Per branch row: accepted accounts, total balance and negative-balance count."""
    per = (contas.where(F.col("Agencia_ID").isNotNull()).groupBy("Agencia_ID")
           .agg(_count().alias("accounts"), _money_sum("Saldo").alias("total_balance"),
                F.count_if(F.col("Saldo") < 0).alias("negative_accounts")))
    return agencias.join(per, "Agencia_ID", "left").select(
        "Agencia_ID", "Nome_Agencia", "Cidade",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"), "total_balance",
        F.coalesce("negative_accounts", F.lit(0)).cast("bigint").alias("negative_accounts"))


def _flow_by_account(transfers: DataFrame, account: str, total: str) -> DataFrame:
    return (transfers.where(F.col(account).isNotNull()).groupBy(account)
            .agg(_count().alias("transfers"), _money_sum("Valor").alias(total),
                 F.min("Data_Hora").alias("first_time"), F.max("Data_Hora").alias("last_time"))
            .select(F.col(account).alias("Conta_ID"), F.col("transfers").cast("bigint"), total,
                    "first_time", "last_time"))


def money_out_by_account(transfers: DataFrame) -> DataFrame:
    """Per sending account: transfers sent, money sent, first and last send time."""
    return _flow_by_account(transfers, "Conta_Origem_ID", "total_out")


def money_in_by_account(transfers: DataFrame) -> DataFrame:
    """Per receiving account: transfers received, money received, first and last receive time."""
    return _flow_by_account(transfers, "Conta_Destino_ID", "total_in")


def _legs(transfers: DataFrame, *keep: str) -> DataFrame:
    """Two rows per transfer: (receiver, v_in = Valor) and (sender, v_out = Valor), plus the keep columns.

    Built with inline() over a two-element array, so the transfers (and whatever plan
    produced them) are evaluated once, not once per direction as a union would.
    """
    no_money = F.lit(None).cast("decimal(15,2)")
    extra = [F.col(c).alias(c) for c in keep]
    receive = F.struct(F.col("Conta_Destino_ID").alias("Conta_ID"), *extra, F.col("Valor").alias("v_in"),
                       no_money.alias("v_out"))
    send = F.struct(F.col("Conta_Origem_ID").alias("Conta_ID"), *extra, no_money.alias("v_in"),
                    F.col("Valor").alias("v_out"))
    return transfers.select(F.inline(F.array(receive, send)))


def net_flow_by_account(contas: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per accepted account: money in, money out and their difference; 0.00 without transfers.

    Each transfer is read once and split into its two legs, so both directions fold
    into one aggregation and the transfers are scanned and shuffled once.
    """
    legs = _legs(transfers)
    flows = (legs.where(F.col("Conta_ID").isNotNull()).groupBy("Conta_ID")
             .agg(_money_sum("v_in").alias("total_in"), _money_sum("v_out").alias("total_out")))
    zero = F.lit(0).cast(MONEY_SUM)
    joined = contas.select("Conta_ID").join(flows, "Conta_ID", "left")
    total_in = F.coalesce("total_in", zero)
    total_out = F.coalesce("total_out", zero)
    return joined.select("Conta_ID", total_in.alias("total_in"), total_out.alias("total_out"),
                         (total_in - total_out).cast("decimal(26,2)").alias("net"))


def loans_by_customer(emprestimos: DataFrame) -> DataFrame:
    """Per borrower: loans, total principal, longest term and latest contract date."""
    return (emprestimos.where(F.col("Cliente_ID").isNotNull()).groupBy("Cliente_ID")
            .agg(_count().cast("bigint").alias("loans"),
                 _money_sum("Valor_Contratado").alias("total_principal"),
                 F.max("Parcelas").alias("max_parcelas"), F.max("Data_Contrato").alias("last_contract")))


def customer_position(clientes: DataFrame, contas: DataFrame, cartoes: DataFrame,
                      emprestimos: DataFrame, transfers: DataFrame) -> DataFrame:
    """One line per customer: accounts, balance, cards, loans, principal, transfers and money sent.

    Cards and transfers are first reduced to one row per account in a single
    aggregation, joined to accounts on the unique account key, then rolled up per
    customer with the balances; loans are rolled up separately.  No count multiplies.
    """
    zero = F.lit(0).cast("bigint")
    no_money = F.lit(None).cast("decimal(15,2)")
    activity = cartoes.where(F.col("Conta_ID").isNotNull()).select(
        "Conta_ID", F.lit(1).cast("bigint").alias("c"), zero.alias("t"), no_money.alias("v")
    ).unionByName(transfers.where(F.col("Conta_Origem_ID").isNotNull()).select(
        F.col("Conta_Origem_ID").alias("Conta_ID"), zero.alias("c"), F.lit(1).cast("bigint").alias("t"),
        F.col("Valor").alias("v")))
    per_account = activity.groupBy("Conta_ID").agg(
        F.sum("c").alias("cards"), F.sum("t").alias("transfers_out"), _money_sum("v").alias("amount_out"))
    accounts = contas.where(F.col("Cliente_ID").isNotNull()).join(per_account, "Conta_ID", "left")
    per_customer = accounts.groupBy("Cliente_ID").agg(
        _count().alias("accounts"), _money_sum("Saldo").alias("total_balance"),
        F.sum("cards").alias("cards"), F.sum("transfers_out").alias("transfers_out"),
        F.sum("amount_out").cast(MONEY_SUM).alias("amount_out"))
    loans = loans_by_customer(emprestimos).select("Cliente_ID", "loans", "total_principal")
    customers = clientes.select("Cliente_ID").distinct()
    out = customers.join(per_customer, "Cliente_ID", "left").join(loans, "Cliente_ID", "left")
    return out.select(
        "Cliente_ID", F.coalesce("accounts", zero).alias("accounts"), "total_balance",
        F.coalesce("cards", zero).alias("cards"), F.coalesce("loans", zero).alias("loans"),
        "total_principal", F.coalesce("transfers_out", zero).alias("transfers_out"), "amount_out")


def monthly_volume_by_type(transfers: DataFrame, tipos: DataFrame) -> DataFrame:
    """Per month (yyyy-MM) and transfer type: transfers and value; NULL types form their own group."""
    per = (transfers.where(F.col("Data_Hora").isNotNull())
           .groupBy(F.date_format("Data_Hora", "yyyy-MM").alias("month"), "Tipo_Transacao_ID")
           .agg(_count().alias("transfers"), _money_sum("Valor").alias("total_value")))
    return per.join(tipos, "Tipo_Transacao_ID", "left").select(
        "month", "Tipo_Transacao_ID", "Descricao", F.col("transfers").cast("bigint"), "total_value")


def daily_transaction_counts(transfers: DataFrame) -> DataFrame:
    """Per calendar day: transfers, distinct senders, total value and self-transfers.

    Distinct senders come from a two-step aggregation, (day, sender) then day, which
    keeps each step a plain partial-aggregate shuffle.
    """
    per_sender = (transfers.where(F.col("Data_Hora").isNotNull())
                  .groupBy(F.to_date("Data_Hora").alias("day"), "Conta_Origem_ID")
                  .agg(_count().alias("n"), F.sum("Valor").alias("v"),
                       F.count_if(F.col("Conta_Origem_ID") == F.col("Conta_Destino_ID")).alias("s")))
    return per_sender.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("transfers"),
        F.count("Conta_Origem_ID").cast("bigint").alias("senders"),
        F.sum("v").cast(MONEY_SUM).alias("total_value"),
        F.sum("s").cast("bigint").alias("self_transfers"))


def top_receiving_accounts(transfers: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts receiving the most money (ties to the smaller ID) and their share of all money in."""
    received = transfers.where(F.col("Conta_Destino_ID").isNotNull())
    per = received.groupBy(F.col("Conta_Destino_ID").alias("Conta_ID")).agg(
        _count().cast("bigint").alias("transfers"), _money_sum("Valor").alias("total_in"))
    top = per.orderBy(F.col("total_in").desc_nulls_last(), F.col("Conta_ID").asc()).limit(k)
    total = per.agg(F.sum("total_in").alias("all_in")).withColumn("_one", F.lit(1))
    ranked = top.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    order = Window.partitionBy("_one").orderBy(F.col("total_in").desc_nulls_last(), F.col("Conta_ID").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "Conta_ID", "transfers", "total_in",
        F.try_divide(F.col("total_in").cast("double"), F.col("all_in").cast("double")).alias("share"))


def approx_daily_accounts(transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact transfers and HyperLogLog++ estimates of distinct senders and receivers."""
    return (transfers.where(F.col("Data_Hora").isNotNull())
            .groupBy(F.to_date("Data_Hora").alias("day"))
            .agg(_count().cast("bigint").alias("transfers"),
                 F.approx_count_distinct("Conta_Origem_ID", rsd).cast("bigint").alias("senders"),
                 F.approx_count_distinct("Conta_Destino_ID", rsd).cast("bigint").alias("receivers")))


def amount_quantiles_by_type(transfers: DataFrame, tipos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per transfer type: exact count and approximate 50th, 95th and 99th percentile amounts.

    percentile_approx keeps a mergeable quantile sketch per group, with rank error
    at most 1/accuracy, so groups of any size stay within bounded memory.
    """
    per = (transfers.where(F.col("Valor").isNotNull()).groupBy("Tipo_Transacao_ID")
           .agg(_count().cast("bigint").alias("transfers"),
                F.percentile_approx("Valor", [0.5, 0.95, 0.99], accuracy).alias("q")))
    return per.join(tipos, "Tipo_Transacao_ID", "left").select(
        "Tipo_Transacao_ID", "Descricao", "transfers",
        *[F.col("q")[i].cast("decimal(15,2)").alias(name) for i, name in enumerate(["p50", "p95", "p99"])])


def cut_in_ranges(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """df with column b: the number of its range in ascending order of column.

    Ranges hold about equally many rows, however unevenly the values are spread.  The result is
    checkpointed, so a row keeps its range if a task runs again.
    """
    return df.repartitionByRange(ranges, column).withColumn("b", F.spark_partition_id()).checkpoint()


def late_arrival_profile(transacoes: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Distribution of lag_days: how far a record's date trails the latest date at or below its ID.

    The running maximum over ID order is computed without a global window: IDs are cut
    into contiguous buckets of about equally many rows, each bucket computes its own running maximum in a
    partitioned window, and a small table of bucket maxima supplies the prefix from
    earlier buckets.
    """
    counted = (transacoes.dropDuplicates()
               .select("Transacao_ID", F.to_date(parse_event_time(F.col("Data_Hora"))).alias("d"))
               .where(F.col("d").isNotNull()))
    n = counted.count()
    if not n:
        return counted.sparkSession.createDataFrame([], "lag_days int, rows bigint, share double")
    per_id = cut_in_ranges(counted.groupBy("Transacao_ID").agg(F.max("d").alias("dmax")), "Transacao_ID",
                           math.ceil(n / rows_per_bucket))
    bucket_max = per_id.groupBy("b").agg(F.max("dmax").alias("bmax"))
    prefix = bucket_max.select(
        "b", F.max("bmax").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)).alias("prev"))
    running = per_id.withColumn("run", F.max("dmax").over(
        Window.partitionBy("b").orderBy("Transacao_ID").rowsBetween(Window.unboundedPreceding, 0)))
    marks = checked_join(running, prefix, "b", "left").select(
        "Transacao_ID", F.greatest("run", "prev").alias("mark"))
    lags = counted.join(marks, "Transacao_ID").select(F.datediff("mark", "d").cast("int").alias("lag_days"))
    per_lag = lags.groupBy("lag_days").agg(_count().cast("bigint").alias("rows"))
    return per_lag.select("lag_days", "rows", (F.col("rows") / F.lit(n)).alias("share"))


def cross_branch_flows(transfers: DataFrame, contas: DataFrame) -> DataFrame:
    """Per month (yyyy-MM), sender branch and receiver branch: transfers and money moved.

    Branches are the Agencia_ID of each side's account as stored (NULL when it has
    none).  Three aggregation steps shrink the rows before each account join: per
    (month, sender, receiver), then per (month, sender branch, receiver), then per
    branch pair, so a receiving account with a large share of all transfers reaches
    its join as a handful of rows.
    """
    dated = transfers.where(F.col("Data_Hora").isNotNull() & F.col("Conta_Origem_ID").isNotNull()
                            & F.col("Conta_Destino_ID").isNotNull())
    pairs = dated.groupBy(F.date_format("Data_Hora", "yyyy-MM").alias("month"), "Conta_Origem_ID",
                          "Conta_Destino_ID").agg(_count().alias("n"), F.sum("Valor").alias("v"))
    branch = contas.select("Conta_ID", "Agencia_ID")
    by_sender = pairs.join(branch.select(F.col("Conta_ID").alias("Conta_Origem_ID"),
                                         F.col("Agencia_ID").alias("from_branch")), "Conta_Origem_ID")
    by_sender = by_sender.groupBy("month", "from_branch", "Conta_Destino_ID").agg(
        F.sum("n").alias("n"), F.sum("v").alias("v"))
    both = by_sender.join(branch.select(F.col("Conta_ID").alias("Conta_Destino_ID"),
                                        F.col("Agencia_ID").alias("to_branch")), "Conta_Destino_ID")
    return both.groupBy("month", "from_branch", "to_branch").agg(
        F.sum("n").cast("bigint").alias("transfers"), F.sum("v").cast(MONEY_SUM).alias("total_value"))


def dormant_accounts(transfers: DataFrame, accounts: DataFrame, days: int = 90) -> DataFrame:
    """Accounts that neither sent nor received a dated transfer in the last `days` days of data.

    The reference day is the latest transfer date.  Each account's last activity is
    a max over both sides of every transfer (partial aggregation absorbs busy
    accounts), joined to the accounts as one row per account.  It is stored, so the
    transfers are worked out once for both; sides without an account count for the reference day.
    """
    dated = transfers.where(F.col("Data_Hora").isNotNull()).select(
        "Conta_Origem_ID", "Conta_Destino_ID", F.to_date("Data_Hora").alias("d"))
    activity = stored_table(
        dated.select(F.explode(F.array("Conta_Origem_ID", "Conta_Destino_ID")).alias("Conta_ID"), "d")
        .groupBy("Conta_ID").agg(F.max("d").alias("last_activity")), "account_activity")
    as_of = activity.agg(F.max("last_activity").alias("d")).first()["d"]
    reference = F.lit(as_of).cast("date")
    joined = accounts.join(activity, "Conta_ID", "left")
    quiet = F.col("last_activity").isNull() | (F.col("last_activity") <= F.date_sub(reference, days))
    return joined.where(quiet).select(
        "Conta_ID", "Cliente_ID", "Agencia_ID", "Saldo", "last_activity",
        F.datediff(reference, F.col("last_activity")).cast("int").alias("days_inactive"))


def loan_exposure_by_branch(agencias: DataFrame, contas: DataFrame, emprestimos: DataFrame) -> DataFrame:
    """Per branch: borrowers holding an account there, their loans and contracted principal.

    A loan belongs to a customer, not an account, so it is attributed to every
    branch where its borrower holds an accepted account; a borrower with accounts in
    two branches counts in both, and several accounts in one branch count once.
    Loans are aggregated per borrower and accounts reduced to distinct (customer,
    branch) pairs before the join, so neither side multiplies the other.
    """
    per_borrower = (emprestimos.where(F.col("Cliente_ID").isNotNull()).groupBy("Cliente_ID")
                    .agg(_count().alias("loans"), F.sum("Valor_Contratado").alias("principal")))
    holdings = (contas.where(F.col("Cliente_ID").isNotNull() & F.col("Agencia_ID").isNotNull())
                .select("Cliente_ID", "Agencia_ID").distinct())
    per_branch = (holdings.join(per_borrower, "Cliente_ID").groupBy("Agencia_ID")
                  .agg(_count().alias("borrowers"), F.sum("loans").alias("loans"),
                       F.sum("principal").cast(MONEY_SUM).alias("total_principal")))
    branches = agencias.where(F.col("Agencia_ID").isNotNull()).select("Agencia_ID").distinct()
    zero = F.lit(0).cast("bigint")
    return branches.join(per_branch, "Agencia_ID", "left").select(
        "Agencia_ID", F.coalesce(F.col("borrowers").cast("bigint"), zero).alias("borrowers"),
        F.coalesce(F.col("loans").cast("bigint"), zero).alias("loans"),
        F.coalesce("total_principal", F.lit(0).cast(MONEY_SUM)).alias("total_principal"))


def balance_history_by_day(contas: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per account and day with a dated transfer: money in, money out and the end-of-day balance.

    The stored balance is taken as the opening balance before the first transfer;
    each day's balance adds the running net flow up to that day.  An account ID
    stored in several accepted rows opens with the sum of their balances
    (account_rows says how many).  Legs are summed per (account, day) map-side
    first, so a busy account reaches the window as at most one row per day; the
    join and the window share one partitioning by account.
    """
    dated = transfers.where(F.col("Data_Hora").isNotNull()).withColumn("day", F.to_date("Data_Hora"))
    legs = _legs(dated, "day")
    zero = F.lit(0).cast(MONEY_SUM)
    daily = (legs.where(F.col("Conta_ID").isNotNull()).groupBy("Conta_ID", "day")
             .agg(F.coalesce(_money_sum("v_in"), zero).alias("money_in"),
                  F.coalesce(_money_sum("v_out"), zero).alias("money_out")))
    opening = (contas.where(F.col("Conta_ID").isNotNull()).groupBy("Conta_ID")
               .agg(_count().cast("bigint").alias("account_rows"), _money_sum("Saldo").alias("opening_balance")))
    net = (F.col("money_in") - F.col("money_out")).cast("decimal(26,2)")
    upto = Window.partitionBy("Conta_ID").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = opening.join(daily, "Conta_ID")
    return joined.select(
        "Conta_ID", "day", "account_rows", "opening_balance", "money_in", "money_out", net.alias("net"),
        (F.col("opening_balance") + F.sum(net).over(upto)).cast("decimal(28,2)").alias("balance"))
