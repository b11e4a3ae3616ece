"""Follow money between accounts: circles of transfers, trails from one account, and senders' habits.

All three read accepted Silver transfers.  A busy account never ends up in one task: circles start
from their least busy account, and a sender's transfers are looked at week by week.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checked_join, stored_table

SECOND, HOUR, DAY = 1_000_000, 3_600_000_000, 86_400_000_000
WEEK = 7 * DAY
# Transfers of an account above which it counts as busy.
BUSY = 200


def event_micros(c: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    minutes = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * (60 * SECOND) + (F.date_part(F.lit("SECOND"), c) * SECOND).cast("long")


def _moves(transfers: DataFrame) -> DataFrame:
    """Transfers of a positive amount at a known time between two different accounts."""
    return (transfers.where((F.col("Valor") > 0) & F.col("Data_Hora").isNotNull()
                            & (F.col("Conta_Origem_ID") != F.col("Conta_Destino_ID")))
            .select("Transacao_ID", F.col("Conta_Origem_ID").alias("sender"), F.col("Conta_Destino_ID").alias("receiver"),
                    "Data_Hora", "Valor"))


def circular_transfers(transfers: DataFrame, hours: int = 72) -> DataFrame:
    """Three transfers in a row that bring money back to its sender within the given hours.

    Each circle is found from its least busy account: a transfer to it meets one from it, and the
    third closes the circle.  So two busy accounts are never joined with each other through a third
    busy one unless all three are busy.  Only accounts with over BUSY transfers are told apart by their number.

    Joins also match on time slots of four times the window.  The first transfer has the slot of its time; the
    others have each slot that they may meet it in, mostly one.
    """
    window = hours * HOUR
    moves = stored_table(_moves(transfers), "money_moves")
    use = moves.select(F.explode(F.array("sender", "receiver")).alias("account")).groupBy("account").count()
    busy = stored_table(use.where(F.col("count") > BUSY), "busy_accounts")
    ranked = moves
    for side in ("sender", "receiver"):
        ranked = checked_join(ranked, busy.select(F.col("account").alias(side), F.col("count").alias(f"{side}_use")), side, "left")
        ranked = ranked.withColumn(f"{side}_rank", F.struct(F.coalesce(f"{side}_use", F.lit(0)), side))
    us, length = event_micros(F.col("Data_Hora")), F.lit(4 * window)
    slot = F.floor(us / length)
    near = F.explode(F.array_distinct(F.array(F.floor((us - window) / length), F.floor((us + window) / length))))

    def named(move: str) -> list[Column]:
        return [F.col(c).alias(f"{move}_{c}") for c in ("Data_Hora", "Transacao_ID", "Valor")]

    def whole(move: str, sender: str, receiver: str) -> Column:
        return F.struct(*(F.col(f"{move}_{c}").alias(c) for c in ("Data_Hora", "Transacao_ID", "Valor")),
                        F.col(sender).alias("sender"), F.col(receiver).alias("receiver"))

    into = ranked.where("receiver_rank < sender_rank").select(
        F.col("receiver").alias("least"), F.col("sender").alias("before"), slot.alias("slot"), *named("x"))
    out = ranked.where("sender_rank < receiver_rank").select(
        F.col("sender").alias("least"), F.col("receiver").alias("after"), near.alias("slot"), *named("y"))
    closing = moves.select(F.col("sender").alias("after"), F.col("receiver").alias("before"), near.alias("slot"), *named("z"))
    limit = F.make_dt_interval(hours=F.lit(hours))
    pairs = into.join(out, ["least", "slot"]).where(
        (F.col("before") != F.col("after")) & (F.abs(F.col("x_Data_Hora") - F.col("y_Data_Hora")) <= limit))
    circles = pairs.join(closing, ["after", "before", "slot"]).select(F.sort_array(F.array(
        whole("x", "before", "least"), whole("y", "least", "after"), whole("z", "after", "before"))).alias("m"))
    first, second, third = (F.col("m")[i] for i in range(3))
    in_order = ((first["Data_Hora"] < second["Data_Hora"]) & (second["Data_Hora"] < third["Data_Hora"])
                & (third["Data_Hora"] - first["Data_Hora"] <= limit) & (first["receiver"] == second["sender"]))
    return circles.where(in_order).select(
        first["Transacao_ID"].alias("first_id"), second["Transacao_ID"].alias("second_id"), third["Transacao_ID"].alias("third_id"),
        first["sender"].alias("account_a"), second["sender"].alias("account_b"), third["sender"].alias("account_c"),
        first["Data_Hora"].alias("started"), third["Data_Hora"].alias("returned"),
        first["Valor"].alias("amount_sent"), third["Valor"].alias("amount_returned"))


def trace_funds(transfers: DataFrame, account: int | None = None, start: datetime | None = None) -> DataFrame:
    """Accounts that money from one account may have reached, when first, and by which transfer.

    Defaults: the sender of the earliest transfer, and its time.  Each pass follows only the accounts
    that money was found to reach earlier than known before, until no such account is left.
    """
    moves = stored_table(_moves(transfers), "money_moves")
    earliest = moves.agg(F.min(F.struct("Data_Hora", "Transacao_ID", "sender")).alias("m")).first()["m"]
    if earliest is not None:
        account = earliest["sender"] if account is None else account
        start = earliest["Data_Hora"] if start is None else start
    others = moves.where(F.col("receiver") != F.lit(account).cast("long"))
    how = F.min(F.struct("Data_Hora", "Transacao_ID", "sender")).alias("how")
    # As text, because a Python time would be moved to the session's time zone.
    since_start = F.lit(start.isoformat() if start else None).cast("timestamp_ntz")

    sent = others.where((F.col("sender") == F.lit(account).cast("long")) & (F.col("Data_Hora") >= since_start))
    reached = fresh = stored_table(sent.groupBy("receiver").agg(how), "funds_reached")
    while not fresh.isEmpty():
        since = fresh.select(F.col("receiver").alias("sender"), F.col("how.Data_Hora").alias("since"))
        offers = checked_join(others, since, "sender").where(F.col("Data_Hora") > F.col("since")).groupBy("receiver").agg(how)
        known = reached.select("receiver", F.col("how").alias("known"))
        fresh = stored_table(offers.join(known, "receiver", "left").where("known is null or how < known").select("receiver", "how"), "funds_fresh")
        reached = stored_table(reached.union(fresh).groupBy("receiver").agg(F.min("how").alias("how")), "funds_reached")
    return reached.select(F.col("receiver").alias("Conta_ID"), F.col("how.Data_Hora").alias("first_arrival"),
                          F.col("how.Transacao_ID").alias("Transacao_ID"), F.col("how.sender").alias("from_account"))


def transfer_risk_features(transfers: DataFrame) -> DataFrame:
    """Each dated transfer with what its sender had done before: how often, how much, when last, to whom.

    Windows hold one week of one sender, and the day before it for the 24-hour figures; sums of all
    earlier weeks are added from one row for each sender and week.
    """
    at = F.col("Data_Hora")
    sent = stored_table(transfers.where(F.col("Conta_Origem_ID").isNotNull() & at.isNotNull()).select(
        "Transacao_ID", F.col("Conta_Origem_ID").alias("sender"), F.col("Conta_Destino_ID").alias("receiver"), "Valor",
        event_micros(at).alias("us")), "sent_transfers")
    own_week = F.floor(F.col("us") / F.lit(WEEK))

    weeks = sent.groupBy("sender", own_week.alias("week")).agg(
        F.count("*").alias("n"), F.count("Valor").alias("amounts"), F.sum("Valor").alias("total"), F.max("us").alias("last"))
    before = Window.partitionBy("sender").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    past = weeks.select("sender", "week", *[F.sum(c).over(before).alias(f"past_{c}") for c in ("n", "amounts", "total")],
                        F.max("last").over(before).alias("past_last"))
    contacts = sent.where("receiver is not null").groupBy("sender", "receiver").agg(F.min("us").alias("first_contact"))
    known = sent.join(contacts, ["sender", "receiver"], "left").select(
        "Transacao_ID", "sender", "Valor", "us", (F.col("us") <= F.col("first_contact")).alias("new_receiver"))

    # A transfer of a week's last day is also looked at in the next week.
    weekly = known.withColumn("week", F.explode(F.array_distinct(F.array(own_week, F.floor((F.col("us") + DAY) / F.lit(WEEK))))))
    same = Window.partitionBy("sender", "week").orderBy("us")
    this_week, last_24h = same.rangeBetween(Window.unboundedPreceding, -1), same.rangeBetween(-DAY, -1)
    own = F.col("week") == own_week
    seen = weekly.select(
        "*", F.count(F.when(own, 1)).over(this_week).alias("n"), F.count(F.when(own, F.col("Valor"))).over(this_week).alias("amounts"),
        F.sum(F.when(own, F.col("Valor"))).over(this_week).alias("total"), F.max("us").over(this_week).alias("last"),
        F.count("*").over(last_24h).alias("transfers_24h"), F.sum("Valor").over(last_24h).alias("amount_24h")).where(own)

    def so_far(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"past_{name}"), F.lit(0))

    mean = F.try_divide(so_far("total").cast("double"), so_far("amounts").cast("double"))
    return seen.join(past, ["sender", "week"]).select(
        "Transacao_ID", so_far("n").alias("earlier_transfers"), "transfers_24h",
        F.coalesce("amount_24h", F.lit(0)).cast("decimal(25,2)").alias("amount_24h"),
        ((F.col("us") - F.greatest("last", "past_last")) / F.lit(float(SECOND))).alias("seconds_since_last"),
        F.when(mean > 0, F.col("Valor").cast("double") / mean).alias("amount_ratio"), "new_receiver")
