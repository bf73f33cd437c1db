"""URL filter: rules by host and path, and character models of accepted and rejected URLs for the rest."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.llm.frames import checkpointed, read_corpus
from adlake.session import bounded_broadcast

#: Verdict of each rule; a rule is a host, which stands for its subdomains too, and the beginning of a path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Characters that a model looks back at most.
LOOK_BACK = 4
#: Size up to which the model is sent to every task rather than shuffled.
BROADCAST_GRAMS = 500_000
_START = "\x02" * LOOK_BACK
_ALPHABET = 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host, or one it is a subdomain of, and the beginning of a path; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def characters(text: Column, lengths: range) -> Column:
    """Every character of a text with what stands before it, for each n-gram length: an array of n-grams."""
    padded = F.concat(F.lit(_START), text)
    ends = F.sequence(F.lit(LOOK_BACK + 1), F.char_length(padded))
    ending = lambda n: F.transform(ends, lambda i: F.substring(padded, i - (n - 1), F.lit(n)))
    return F.when(F.char_length(text) > 0, F.concat(*map(ending, lengths))).otherwise(F.array().cast("array<string>"))


def gram_ratios(texts: DataFrame) -> DataFrame:
    """Log-likelihood ratio of every character in its context, accepted over rejected: (gram, ratio).

    ``texts`` has (text, accepted, rejected), the last two saying how often the text counts for each model; texts
    that count for neither still get their n-grams listed.  Each model is a Markov chain of variable order: a
    context's distribution is mixed with that of the next shorter one, which weighs as much as the context has
    different followers (Witten-Bell smoothing), down to a uniform one.
    """
    grams = texts.select("accepted", "rejected", F.explode(characters(F.col("text"), range(1, LOOK_BACK + 2))).alias("gram"))
    counts = checkpointed(grams.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    shorter = None
    for n in range(1, LOOK_BACK + 2):
        context = Window.partitionBy(F.substring("gram", 1, n - 1))
        level = counts.where(F.char_length("gram") == n)
        for side in ("accepted", "rejected"):
            level = (level.withColumn(f"{side}_all", F.sum(side).over(context))
                     .withColumn(f"{side}_kinds", F.sum((F.col(side) > 0).cast("int")).over(context)))
        level = level.withColumn("end", F.substring("gram", 2, n - 1))
        if shorter is None:
            level = level.withColumn("accepted_short", F.lit(1 / _ALPHABET)).withColumn("rejected_short", F.lit(1 / _ALPHABET))
        else:
            level = level.join(shorter, "end")
        chance = lambda side: F.when(F.col(f"{side}_all") == 0, F.col(f"{side}_short")).otherwise(
            (F.col(side) + F.greatest(F.lit(1), f"{side}_kinds") * F.col(f"{side}_short"))
            / (F.col(f"{side}_all") + F.greatest(F.lit(1), f"{side}_kinds")))
        shorter = level.select(F.col("gram").alias("end"), chance("accepted").alias("accepted_short"),
                               chance("rejected").alias("rejected_short"))
    return shorter.select(F.col("end").alias("gram"), F.log(F.col("accepted_short") / F.col("rejected_short")).alias("ratio"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs: (score, accepted, rejected), both sides weighing the same.

    Scores are counted in hundredths, so the driver sees a few thousand numbers at most.
    """
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("score") * 100))).alias("step")
    bins = sorted(scored.groupBy(step).agg(F.sum("accepted"), F.sum("rejected")).collect())
    accepted, rejected = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not accepted or not rejected:
        return 0.0
    best, at, below, out = accepted * rejected, 0.0, 0, rejected
    for step, good, bad in bins:  # the threshold lies right above this bin
        below, out = below + good, out - bad
        if (cost := below * rejected + out * accepted) < best:
            best, at = cost, (step + 1) / 100
    return at


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Host, path, fitting rule, verdict and score of every (page_id, url).

    The longest fitting rule decides.  Its verdicts also teach the models: four fifths of the distinct URLs under a
    rule are counted, the others place the threshold.  A URL without a rule is allowed if its host and path are, per
    character, likelier among accepted than among rejected URLs by the threshold or more; without host and path it
    is blocked.  One row per input row, repeated rows and null page_ids included.
    """
    host, path = host_and_path(F.col("url"))
    judged = (pages.groupBy("page_id", "url").agg(F.count("*").alias("times")).withColumn("host", host).withColumn("path", path)
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("text", F.concat("host", "path")))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, say) for rule, say in rules.items()], F.lit("none"))
    known = {side: (verdict == say).cast("int") for side, say in (("accepted", "allow"), ("rejected", "block"))}
    judged = checkpointed(judged.withColumns(known))
    teaches = F.pmod(F.xxhash64("text"), F.lit(5)) != 0
    texts = judged.select("text", *[F.when(teaches, F.col(side)).otherwise(0).alias(side) for side in known]).distinct()
    ratios = bounded_broadcast(checkpointed(gram_ratios(texts)), BROADCAST_GRAMS)
    spelled = judged.withColumn("gram", F.explode_outer(characters(F.col("text"), range(LOOK_BACK + 1, LOOK_BACK + 2))))
    scored = checkpointed(spelled.join(ratios, "gram", "left").groupBy(judged.columns).agg(F.avg("ratio").alias("score")))
    threshold = calibrated_threshold(scored.where(~teaches & F.col("score").isNotNull()))
    likely = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.withColumn("verdict", F.when(F.col("rule").isNull(), likely).otherwise(verdict)).select(
        "page_id", "host", "path", "rule", "verdict", "score", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))).alias("time")
    ).drop("time")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page of ``pages``."""
    return judge_urls(read_corpus(spark, folder, "pages", "page_id", "url"))
