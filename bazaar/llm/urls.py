"""URL filter: site rules first, a character language model for everything else.

Two variable-order Markov models, one of accepted and one of rejected URLs, give
the likelihood of each character after the two before it.  Each order is
smoothed by the next shorter one, in proportion to how many different
characters followed its context (Witten-Bell).  The difference of the two
log-likelihoods per character is compared with a threshold that best parts the
training URLs held back for calibration.

The URLs that a rule decides are the training data.  A null URL or one without
``://`` has an empty host and path and fits no rule; without characters its
difference is 0.  If no URL was accepted or none rejected, everything without a
rule is allowed.  Repeated rows are judged alike.

All steps are column expressions; only the finished model, whose size the
alphabet fixes, passes through the driver as a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

#: (host and path prefix, verdict); a rule fits its host, all subdomains and every path that starts with its path.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789-./_?=&%"
SYMBOLS = len(ALPHABET) + 1
#: One training URL in so many is held back to set the threshold.
HELD_BACK = 5
#: Steps in which differences per character are counted for the threshold, and their range.
STEP, RANGE = 0.01, 8.0


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` (in lower case) and ``path`` of a URL."""
    pattern = r"://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    known = F.coalesce(url, F.lit(""))
    return {
        "host": F.translate(F.regexp_extract(known, pattern, 1), upper, lower),
        "path": F.regexp_extract(known, pattern, 2),
    }


def _rule_choice(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, rest = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        fits &= F.startswith("path", F.lit(slash + rest))
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _symbols(text: Column) -> Column:
    """Places of the characters in the alphabet, from 0, after two blanks that start every URL."""
    places = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.concat(F.array(F.lit(0), F.lit(0)), F.when(F.length(text) > 0, places).otherwise(F.array().cast("array<int>")))


def _triples(symbols: Column) -> Column:
    """For each character, one number for it and the two before it."""
    return F.transform(
        F.slice(symbols, 3, F.greatest(F.size(symbols) - 2, F.lit(0))),
        lambda c, i: (F.get(symbols, i) * SYMBOLS + F.get(symbols, i + 1)) * SYMBOLS + c,
    )


def _log_likelihoods(counts: DataFrame, side: str) -> DataFrame:
    """ln P(character | two before it) of one model, for every triple: ``triple``, ``side``."""
    spark = counts.sparkSession
    seen = counts.where(F.col(side) > 0).select(
        (F.col("triple") / SYMBOLS**2).cast("int").alias("x"),
        (F.col("triple") / SYMBOLS).cast("int").alias("xy"),
        (F.col("triple") % SYMBOLS).alias("z"),
        F.col(side).alias("n"),
    ).withColumn("y", F.col("xy") % SYMBOLS)
    one = seen.groupBy("z").agg(F.sum("n").alias("n1"))
    one_all = seen.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all1"), F.count_distinct("z").alias("kinds1"))
    two = seen.groupBy("y", "z").agg(F.sum("n").alias("n2"))
    two_all = two.groupBy("y").agg(F.sum("n2").alias("all2"), F.count("*").alias("kinds2"))
    three = seen.groupBy("xy", "z").agg(F.sum("n").alias("n3"))
    three_all = three.groupBy("xy").agg(F.sum("n3").alias("all3"), F.count("*").alias("kinds3"))

    every = spark.range(SYMBOLS**3).select(
        F.col("id").cast("int").alias("triple"),
        (F.col("id") / SYMBOLS).cast("int").alias("xy"),
        (F.col("id") / SYMBOLS % SYMBOLS).cast("int").alias("y"),
        (F.col("id") % SYMBOLS).cast("int").alias("z"),
    )
    joined = (
        every.join(one, "z", "left")
        .join(two, ["y", "z"], "left")
        .join(two_all, "y", "left")
        .join(three, ["xy", "z"], "left")
        .join(three_all, "xy", "left")
        .join(F.broadcast(one_all))
        .na.fill(0)
    )
    shorter = (F.col("n1") + F.col("kinds1") / SYMBOLS + F.lit(1 / SYMBOLS)) / (F.col("all1") + F.col("kinds1") + 1)
    for order in (2, 3):
        n, total, kinds = F.col(f"n{order}"), F.col(f"all{order}"), F.col(f"kinds{order}")
        shorter = F.when(total > 0, (n + kinds * shorter) / (total + kinds)).otherwise(shorter)
    return joined.select("triple", F.ln(shorter).alias(side))


def _constant(values: list[float]) -> Column:
    """An array constant that every task holds once."""
    return F.split(F.lit(",".join(f"{v:.5g}" for v in values)), ",").cast("array<double>")


def _difference(model: list[float]) -> Column:
    """Log-likelihood difference per character of column ``triples``; above 0, the URL looks accepted."""
    weights = _constant(model)
    total = F.aggregate("triples", F.lit(0.0), lambda acc, t: acc + F.get(weights, t))
    return F.when(F.size("triples") > 0, total / F.size("triples")).otherwise(0.0)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = SITE_RULES) -> DataFrame:
    """Per page its ``host``, ``path``, the ``rule`` that decided (or null), the model's ``score`` and the ``verdict``."""
    parts = pages.select("page_id", "url").withColumns(url_parts(F.col("url")))
    ruled = parts.withColumn("choice", _rule_choice(rules))
    address = F.concat("host", "path")
    encoded = stored(
        ruled.select("page_id", "host", "path", "choice.*", _triples(_symbols(F.lower(address))).alias("triples"),
                     (F.pmod(F.xxhash64(address), F.lit(HELD_BACK)) == 0).alias("held_back")),
        "url-characters",
    )
    decided = encoded.where("rule is not null").withColumn("accepted", F.col("verdict") == "allow")
    counts = stored(
        decided.where("not held_back")
        .select("accepted", F.explode("triples").alias("triple"))
        .groupBy("triple")
        .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")),
        "url-character-counts",
    )
    known = counts.agg(F.max(F.col("yes") > 0), F.max(F.col("no") > 0)).first()
    if not (known[0] and known[1]):
        score, threshold = F.lit(0.0), 0.0
    else:
        difference = _log_likelihoods(counts, "yes").join(_log_likelihoods(counts, "no"), "triple")
        model = [r[0] for r in difference.orderBy("triple").select(F.col("yes") - F.col("no")).collect()]
        score = _difference(model)
        threshold = _threshold(decided.where("held_back").withColumn("score", score))
    verdict = F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return encoded.withColumn("score", score).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def _threshold(held_back: DataFrame) -> float:
    """The difference from which on a URL is accepted, so that both kinds are wrong least often on average."""
    step = F.floor(F.greatest(F.lit(-RANGE), F.least(F.lit(RANGE), F.col("score"))) / STEP).cast("int")
    counted = (
        held_back.groupBy(step.alias("step"))
        .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
        .orderBy("step")
        .collect()
    )
    yes, no = sum(r["yes"] for r in counted), sum(r["no"] for r in counted)
    if not yes or not no:
        return 0.0
    best, at = 1.0, 0.0
    lost, stopped = 0, 0
    for row in counted:
        wrong = lost / yes + 1 - stopped / no
        if wrong < best:
            best, at = wrong, row["step"] * STEP
        lost, stopped = lost + row["yes"], stopped + row["no"]
    return at
