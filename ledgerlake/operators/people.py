"""Find people who are registered more than once, under damaged numbers, other spellings or missing dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import fold_accents
from ledgerlake.operators.silver import plain_cpf
from ledgerlake.session import stored_table

DIGITS = 11
# Edits that a name or number may have and still be the same one.
EDITS = 2
# Records that may share a clue before it is combined with others.
COMMON = 50


def near(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, EDITS) >= 0


def match_people(records: DataFrame, key: str = "Cliente_ID", name: str = "Nome", number: str = "CPF", born: str = "Data_Nascimento") -> DataFrame:
    """id_a and id_b: pairs of records that are the same person, each pair once.

    Two records are candidates if they share the first or last nine digits of their number, or birth date,
    initial and last or first name.  They match if their numbers are equal, or if two of name, number and
    birth date agree and the third doesn't contradict.  Names and numbers agree within two edits, and also
    when the shorter name only lacks the last words.  A clue that over 50 records share, such as a junk
    number, makes candidates only together with the birth date and the name.
    """
    folded = F.regexp_replace(F.trim(fold_accents(F.col(name))), r"\s+", " ")
    cpf = F.regexp_replace(plain_cpf(F.col(number)), "[^0-9]", "")
    people = stored_table(records.select(F.col(key).alias("id"), F.when(folded != "", folded).alias("name"),
                                         F.when(F.length(cpf) >= DIGITS - 1, cpf).alias("cpf"), F.trim(F.col(born)).alias("born")), "people")
    words = F.split("name", " ")
    dated = [F.concat_ws("|", F.lit(side), "born", F.left("name", F.lit(1)), word) for side, word in (("l", F.element_at(words, -1)), ("f", F.element_at(words, 1)))]
    clues = F.array_compact(F.array(
        F.when(F.length("cpf") >= DIGITS, F.concat(F.lit("a"), F.left("cpf", F.lit(9)))), F.concat(F.lit("z"), F.right("cpf", F.lit(9))),
        *(F.when(F.col("born").isNotNull() & F.col("name").isNotNull(), clue) for clue in dated)))
    clued = people.withColumn("clue", F.explode(F.array_distinct(clues)))
    common = stored_table(clued.groupBy("clue").count().where(F.col("count") > COMMON).select("clue", F.lit(True).alias("common")), "common_clues")
    finer = F.when(F.col("common"), F.concat_ws("|", "clue", "born", "name")).otherwise(F.col("clue"))
    clued = clued.join(common, "clue", "left").withColumn("clue", finer).drop("common")

    a, b = clued.alias("a"), clued.alias("b")
    pairs = a.join(b, (F.col("a.clue") == F.col("b.clue")) & (F.col("a.id") < F.col("b.id")))

    def both(column: str) -> tuple[Column, Column]:
        return F.col(f"a.{column}"), F.col(f"b.{column}")

    (name_a, name_b), (cpf_a, cpf_b), (born_a, born_b) = both("name"), both("cpf"), both("born")
    same_name = near(name_a, name_b) | F.concat(name_a, F.lit(" ")).startswith(F.concat(name_b, F.lit(" "))) | F.concat(name_b, F.lit(" ")).startswith(F.concat(name_a, F.lit(" ")))
    verdicts = [same_name, near(cpf_a, cpf_b), born_a == born_b]
    agree = sum((F.coalesce(v.cast("int"), F.lit(0)) for v in verdicts), F.lit(0))
    against = sum((F.coalesce((~v).cast("int"), F.lit(0)) for v in verdicts), F.lit(0))
    one_number = (F.length(cpf_a) == DIGITS) & (cpf_a == cpf_b)
    return pairs.where(F.coalesce(one_number, F.lit(False)) | (agree >= 2) & (against == 0)).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()
