"""Allow or block page addresses by rules, and by character models where no rule fits.

The addresses that rules allow or block train two character models of
variable order.  A character's probability blends what followed the same four,
three, two, one and no characters before, each order weighted by how much it
has seen (Witten-Bell smoothing).  An address is allowed if the mean
log-likelihood difference of its characters reaches a threshold calibrated on
addresses the models have not seen.  All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.storage import stored

#: Characters of context in the highest order.
ORDER = 4
#: One in so many ruled addresses calibrates the threshold instead of training.
CALIBRATION_SHARE = 5
#: Distinct character sequences (under 100 bytes each) that may be broadcast; more are joined by a shuffle.
BROADCAST_GRAMS = 500_000
_START = "\x02" * ORDER
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; both empty without a ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and the beginning of ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(address: Column) -> Column:
    """Each character with the characters before it."""
    return bound(F.split(F.concat(F.lit(_START), address), ""), lambda c: F.transform(
        F.sequence(F.lit(1), F.size(c) - ORDER), lambda i: F.array_join(F.slice(c, i, ORDER + 1), "")))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``gram, ratio``: log-likelihood of its last character under allowed minus blocked addresses.

    ``counts`` has every gram of the corpus with how often ``allow`` and
    ``block`` addresses of the training part hold it.
    """
    orders = [counts]
    for _ in range(ORDER):
        orders.append(orders[-1].groupBy(F.expr("substring(gram, 2)").alias("gram"))
                      .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    lower = None
    for length, grams in enumerate(reversed(orders), 1):
        context = Window.partitionBy("context")
        grams = grams.withColumn("context", F.expr(f"substring(gram, 1, {length - 1})"))
        if lower is None:
            grams = grams.withColumns({"lower_allow": F.lit(1 / 256), "lower_block": F.lit(1 / 256)})
        else:
            grams = grams.withColumn("suffix", F.expr("substring(gram, 2)")).join(lower, "suffix")
        chance = {}
        for kind in ("allow", "block"):
            followers = F.sum((F.col(kind) > 0).cast("long")).over(context)
            seen = F.sum(kind).over(context)
            chance[kind] = F.when(seen > 0, (F.col(kind) + followers * F.col(f"lower_{kind}")) / (seen + followers)).otherwise(F.col(f"lower_{kind}"))
        lower = grams.select(F.col("gram").alias("suffix"), chance["allow"].alias("lower_allow"), chance["block"].alias("lower_block"))
    return lower.select(F.col("suffix").alias("gram"), (F.log("lower_allow") - F.log("lower_block")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The middle of the gap that best tells allowed from blocked addresses."""
    step = F.round(F.greatest(F.least("score", F.lit(20.0)), F.lit(-20.0)) * 100)
    steps = (scored.groupBy(step.alias("step"))
             .agg(F.sum((F.col("ruled") == "allow").cast("long")).alias("allow"), F.sum((F.col("ruled") == "block").cast("long")).alias("block")))
    above, everything = Window.orderBy(F.desc("step")), Window.partitionBy()
    right = (F.sum("allow").over(above) / F.greatest(F.sum("allow").over(everything), F.lit(1))
             - F.sum("block").over(above) / F.greatest(F.sum("block").over(everything), F.lit(1)))
    middle = (F.col("step") + F.coalesce(F.lead("step").over(above), F.col("step"))) / 200
    best = steps.select(right.alias("right"), middle.alias("middle")).orderBy(F.desc("right"), F.abs("middle"), "middle").first()
    return best["middle"] if best else 0.0


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page.

    ``rules`` maps ``host/path`` beginnings to ``allow`` or ``block``; the
    longest that fits decides.  Other pages are decided by the models, and
    only they have a ``score``, which is 0 for null urls and urls without a
    ``://``.  Rules read host and path; the models also read query and
    fragment.  Without addresses ruled both ways all scores are 0 or one-sided
    and the threshold is what separates best.  Repeated rows are judged
    alike; an empty table gives an empty result; other columns are not read.
    """
    host, path = host_and_path("url")
    verdict = F.create_map(*(F.lit(x) for pair in sorted(rules.items()) for x in pair)) if rules else F.create_map().cast("map<string,string>")
    address = F.concat("host", F.expr("substring(url, instr(url, '://') + 3 + length(host))"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules))
    parsed = parsed.withColumn("ruled", F.element_at(verdict, F.col("rule"))).withColumn("address", address)
    calibrates = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    trains = {kind: F.sum(((F.col("ruled") == kind) & ~calibrates).cast("long")) for kind in ("allow", "block")}
    counts = (parsed.where("host <> ''").select("ruled", "url", F.explode(_grams(F.col("address"))).alias("gram"))
              .groupBy("gram").agg(*(F.coalesce(n, F.lit(0)).alias(kind) for kind, n in trains.items())))
    ratios = stored(log_ratios(stored(counts, "url-grams")), "url-ratios")
    if ratios.count() <= BROADCAST_GRAMS:
        ratios = F.broadcast(ratios)

    def scored(rows: DataFrame, keep: list[str]) -> DataFrame:
        grams = rows.select(*keep, F.explode_outer(F.when(F.col("host") != "", _grams(F.col("address")))).alias("gram"))
        return grams.join(ratios, "gram", "left").groupBy(*keep).agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"))

    threshold = _threshold(scored(parsed.where(F.col("ruled").isNotNull() & calibrates), ["page_id", "url", "host", "path", "ruled"]))
    output = ["page_id", "host", "path", "rule"]
    by_rule = parsed.where("ruled is not null").select(*output, F.col("ruled").alias("verdict"), F.lit(None).cast("double").alias("score"))
    free = parsed.where("ruled is null").withColumn("row", F.monotonically_increasing_id())
    by_model = scored(free, [*output, "row"]).select(*output, F.when(F.col("score") >= threshold, "allow").otherwise("block").alias("verdict"), "score")
    return by_rule.unionByName(by_model)
