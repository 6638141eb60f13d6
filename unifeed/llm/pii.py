"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns give the certain spans. Loose generators then propose more, overlapping ones, such as phone
numbers without a plus sign or addresses with the at sign written out. Boosted trees score them by format
and context. The trees learn from the candidates that a strict pattern confirms or that hold up by checks which do
not ask for its marks: digit counts, check digits, address parts, words nearby. A threshold per kind, set on the
candidates apart from the certain spans, keeps additions about as reliable as asked for. All of it runs as column
expressions; the trees too become one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifeed.session import written

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
#: A match starts where a run of its characters does, or where the match before it ended.
STRICT = (
    rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
LOOSE = (
    r"(?<![\w.%+-])[\w.%+-]{1,64}+\x20?(?:@|[(\[](?i:at)[)\]])\x20?[\w-]{1,64}+"
    r"(?:(?:\x20?[(\[](?i:dot)[)\]]\x20?|\x20\.\x20|\.\x20(?=(?:com|org|net|edu|gov)(?!\w))|\x20?\.)[\w-]{1,64}+){1,8}+",
    r"(?<![0-9])[0-9]{1,3}(?:\x20?[.,]\x20?[0-9]{1,3}){3}(?![0-9])",
    r"(?<![0-9])[0-9](?:[\x20._/-]?[0-9]){12,18}+(?![0-9])",
    r"(?<![0-9])[+(]{0,2}[0-9][\x20()./0-9-]{7,20}[0-9](?![0-9])",
)
_WORTH_A_LOOK = r"[0-9@]|[(\[](?i:at)[)\]]"
#: Words shortly before a candidate that speak for its kind, and for some other number.
_CUES = (r"(?i)mail|contact|write", r"(?i)\b(ip|host|server|address)", r"(?i)card|visa|credit|account", r"(?i)\b(tel|call|fax|mobile|cell)|phone")
_OTHER_CUES = r"(?i)\b(order|invoice|isbn|serial|item|part|ref|id)\b[^0-9]*$"
#: Digits that are no phone number: dates, spans of years, and amounts in groups of three.
_DATED = (r"(?<![0-9])(19|20)[0-9]{2}[\x20./-]+([0-9]{1,2}[\x20./-]+[0-9]{1,2}|(19|20)[0-9]{2})(?![0-9])"
          r"|(?<![0-9])[0-9]{1,2}[./-][0-9]{1,2}[./-](19|20)[0-9]{2}(?![0-9])")
_AMOUNT = r"^[0-9]{1,3}([\x20.][0-9]{3})+$"
_ISSUED = r"^(3[0-9]|4|5[1-5]|2[2-7]|6)"
FEATURES = ("kind", "length", "digits", "letters", "marks", "longest", "groups", "cue", "after_space", "before_space", "luhn")
#: Candidates apart from the certain spans, and the others, weigh no more than so many in training.
WEIGHT = 20_000
PRECISION = 0.9
#: Outputs gathered at a time when a text's matches are gone through in order.
BLOCK = 32
_SPAN = "array<struct<start:int,kind:int,end:int>>"
_MATCH = "struct<start:int,kind:int,end:int,found:string,before:string,after:string>"
_CANDIDATE = "struct<start:int,kind:int,end:int,x:array<double>,right:boolean,apart:boolean>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """The outputs, of type ``kind``, of ``step(state, item)``, which also gives the state for the next item.

    Every step copies what has been gathered so far. So the states between blocks are found first, and then each
    block's outputs by themselves.
    """
    def one(a: Column, x: Column) -> Column:
        after, out = step(a["state"], x)
        return F.struct(after.alias("state"), F.concat(a["out"], F.array(out)).alias("out"))

    def over(all_items: Column) -> Column:
        part = lambda i: F.slice(all_items, i * BLOCK + 1, BLOCK)
        states = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int")), F.array(state), lambda done, i: F.concat(
            done, F.array(F.aggregate(part(i), F.element_at(done, -1), lambda a, x: step(a, x)[0]))))
        return F.flatten(F.transform(states, lambda s, i: F.aggregate(
            part(i), F.struct(s.alias("state"), F.array().cast(f"array<{kind}>").alias("out")), one)["out"]))
    return _let(items, over)


def _located(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their place, in characters, the 20 characters before them and the one after."""
    def paired(p: Column) -> Column:
        rest = lambda x: F.slice(x, 2, F.greatest(F.size(x), F.lit(1)))
        return F.filter(F.arrays_zip(p["gap"].alias("gap"), p["found"].alias("found"), rest(p["gap"]).alias("next_gap"), rest(p["found"]).alias("next_found")),
                        lambda x: x["found"].isNotNull())

    def step(a: Column, x: Column) -> tuple[Column, Column]:
        start, before = a["at"] + F.length(x["gap"]), F.substring(F.concat(a["tail"], x["gap"]), -20, 20)
        end = start + F.length(x["found"])
        after = F.substring(F.concat(x["next_gap"], F.coalesce(x["next_found"], F.lit(""))), 1, 1)
        return (F.struct(end.alias("at"), F.substring(F.concat(before, x["found"]), -20, 20).alias("tail")),
                F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["found"].alias("found"), before.alias("before"), after.alias("after")))
    pieces = F.struct(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return _scan(_let(pieces, paired), F.struct(F.lit(0).alias("at"), F.lit("").alias("tail")), step, _MATCH)


def _address_parts(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _confirmed(span: Column) -> Column:
    """What a pattern alone cannot say of a match."""
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    return (F.when(span["kind"] == 0, True).when(span["kind"] == 1, _address_parts(span["found"]))
            .when(span["kind"] == 2, F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .otherwise(F.length(digits).between(10, 15)))


def _cued(before: Column, kind: Column) -> Column:
    return F.coalesce(*[F.when(kind == i, before.rlike(words)) for i, words in enumerate(_CUES)])


def _holds_up(c: Column) -> Column:
    """Whether a loose candidate is of its kind by what it says and what stands near it, however it is written."""
    found, before, after = c["found"], c["before"], c["after"]
    cued, digits = _cued(before, c["kind"]), F.regexp_replace(found, "[^0-9]", "")
    size = F.length(digits)
    address = F.regexp_replace(F.regexp_replace(found, r"\x20?[(\[](?i:at)[)\]]\x20?", "@"), r"\x20?[(\[](?i:dot)[)\]]\x20?", ".")
    address = F.when(cued, F.regexp_replace(address, r"\x20", "")).otherwise(address)
    phone = F.when(cued, size.between(7, 15)).otherwise(
        size.between(10, 15) & found.rlike("[0-9][^0-9]+[0-9]") & ~found.rlike(_AMOUNT) & ~digits.rlike("^97[89][0-9]{10}$") & ~before.rlike(_OTHER_CUES))
    return (F.when(c["kind"] == 0, address.rlike(r"^[\w.%+-]*\w@([\w-]+\.)+[A-Za-z]{2,}$"))
            .when(c["kind"] == 1, (cued | ~found.rlike(r"[\x20,]")) & _address_parts(F.regexp_replace(found, r"\x20?[.,]\x20?", ".")))
            .when(c["kind"] == 2, size.between(13, 19) & F.call_function("luhn_check", digits) & (cued | digits.rlike(_ISSUED)))
            .otherwise(phone & ~found.rlike(_DATED) & ~before.rlike(r"\w$") & ~after.rlike(r"^\w")))


def _features(c: Column) -> Column:
    """Format and context of a candidate, in the order of ``FEATURES``; a leading plus sign is not shown."""
    body = F.regexp_replace(c["found"], r"^\+", "")
    count = lambda pattern: F.length(F.regexp_replace(body, pattern, ""))
    groups = F.filter(F.split(body, r"\W+"), lambda g: g != "")
    before, after = c["before"], c["after"]
    cue = F.when(_cued(before, c["kind"]), 1).when(before.rlike(_OTHER_CUES), -1).otherwise(0)
    return F.transform(F.array(
        c["kind"], F.length(body), count("[^0-9]"), count("[^A-Za-z]"), count(r"[\w\x20]"), F.array_max(F.transform(groups, F.length)), F.size(groups),
        cue, after.rlike(r"^(\s|$)").cast("int"), before.rlike(r"(^|\s)$").cast("int"),
        F.call_function("luhn_check", F.regexp_replace(body, "[^0-9]", "")).cast("int")), lambda x: F.coalesce(x, F.lit(0)).cast("double"))


def _compared(base: Column, loose: Column) -> Column:
    """Candidates by place; ``right`` also if they are a certain span, ``apart`` if they overlap none.

    Both lists are gone through together, once from either end: what overlaps a candidate began before it and
    reaches into it, or is the next to begin.
    """
    fields = lambda c, *names: [c[n].alias(n) for n in names]
    listed = F.concat(
        F.transform(base, lambda b: F.struct(*fields(b, "start", "kind"), F.lit(False).alias("loose"), *fields(b, "end"),
                                             F.array().cast("array<double>").alias("x"), F.lit(True).alias("right"), F.lit(True).alias("apart"))),
        F.transform(loose, lambda c: F.struct(*fields(c, "start", "kind"), F.lit(True).alias("loose"), *fields(c, "end", "x", "right"), F.lit(True).alias("apart"))))

    def forward(a: Column, c: Column) -> tuple[Column, Column]:
        same = (a["start"] == c["start"]) & (a["kind"] == c["kind"]) & (a["end"] == c["end"])
        last = F.when(c["loose"], a).otherwise(F.struct(*fields(c, "start", "kind", "end"), F.greatest(a["reach"], c["end"]).alias("reach")))
        return last, F.struct(*fields(c, "start", "kind", "loose", "end", "x"), (c["right"] | same).alias("right"), (a["reach"] <= c["start"]).alias("apart"))

    def backward(following: Column, c: Column) -> tuple[Column, Column]:
        return F.when(c["loose"], following).otherwise(c["start"]), F.struct(
            *fields(c, "start", "kind", "loose", "end", "x", "right"), (c["apart"] & (following >= c["end"])).alias("apart"))
    both = _CANDIDATE.replace("end:int", "loose:boolean,end:int")
    none = F.struct(*[F.lit(-1).alias(n) for n in ("start", "kind", "end", "reach")])
    done = _scan(F.reverse(_scan(F.array_sort(listed), none, forward, both)), F.lit(2**31 - 1), backward, both)
    return F.transform(F.filter(done, lambda c: c["loose"]), lambda c: F.struct(*fields(c, "start", "kind", "end", "x", "right", "apart")))


def _spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document with its certain spans and the candidates for more."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    strict = F.filter(F.concat(*[_located(text, p, i) for i, p in enumerate(STRICT)]), _confirmed)
    loose = F.concat(*[_located(text, p, i) for i, p in enumerate(LOOSE)])
    base = F.array_sort(F.transform(strict, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    seen = F.transform(loose, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"), _features(c).alias("x"),
                                                 F.coalesce(_holds_up(c), F.lit(False)).alias("right")))
    both = _let(F.struct(base.alias("base"), seen.alias("seen")), lambda f: F.struct(f["base"].alias("base"), _compared(f["base"], f["seen"]).alias("loose")))
    found = docs.select(F.col(id_col).alias("id"), F.when(text.rlike(_WORTH_A_LOOK), both).alias("found"))
    return found.select("id", F.coalesce("found.base", F.array().cast(_SPAN)).alias("base"),
                        F.coalesce("found.loose", F.array().cast(f"array<{_CANDIDATE}>")).alias("loose"))


def _tree(node, x: Column) -> Column:
    """A decision tree's prediction as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(x[split.featureIndex()] <= F.lit(float(split.threshold())), _tree(node.leftChild(), x)).otherwise(_tree(node.rightChild(), x))


class Scorer(NamedTuple):
    """Boosted trees, and from which score on a candidate of each kind is taken; above 1 means never."""

    roots: list
    weights: list[float]
    thresholds: list[float]

    def chance(self, x: Column) -> Column:
        total = sum((F.lit(w) * _tree(root, x) for root, w in zip(self.roots, self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def _chosen(good: Column) -> Column:
    """Of overlapping candidates the best ones; ``good`` has ``start``, ``end``, ``kind`` and ``p``, lower being better.

    Candidates are chosen within each stretch of text that they cover without a gap.
    """
    fields = lambda c, *names: [c[n].alias(n) for n in names]

    def stretch(a: Column, c: Column) -> tuple[Column, Column]:
        first = F.when(c["start"] >= a["reach"], c["start"]).otherwise(a["first"])
        return (F.struct(first.alias("first"), F.greatest(a["reach"], c["end"]).alias("reach")),
                F.struct(first.alias("first"), *fields(c, "p", "start", "kind", "end")))

    def pick(a: Column, c: Column) -> tuple[Column, Column]:
        span = F.struct(*fields(c, "start", "kind", "end"))
        taken = F.when(a["first"] == c["first"], a["taken"]).otherwise(F.array().cast(_SPAN))
        free = ~F.exists(taken, lambda o: (o["start"] < c["end"]) & (c["start"] < o["end"]))
        return (F.struct(c["first"].alias("first"), F.when(free, F.concat(taken, F.array(span))).otherwise(taken).alias("taken")),
                F.when(free, span))
    by_place = F.array_sort(F.transform(good, lambda c: F.struct(*fields(c, "start", "kind", "end", "p"))))
    grouped = _scan(by_place, F.struct(F.lit(0).alias("first"), F.lit(0).alias("reach")), stretch, "struct<first:int,p:double,start:int,kind:int,end:int>")
    none = F.struct(F.lit(-1).alias("first"), F.array().cast(_SPAN).alias("taken"))
    return F.filter(_scan(F.array_sort(grouped), none, pick, "struct<start:int,kind:int,end:int>"), lambda c: c.isNotNull())


def train(spans: DataFrame, precision: float = PRECISION) -> Scorer | None:
    """Learn from all candidates; None if none is right.

    Those that look the same are one row with their number, so what is learned from grows with the ways of writing, not
    with the texts. A candidate is right if it is a certain span or holds up by the checks. Thresholds are calibrated on candidates
    that could be added and that the trees did not see, or on those seen if a kind has no other: the lowest
    at which the share of right ones is ``precision``. If all are right, all are taken.
    """
    rows = spans.select(F.explode("loose").alias("c")).select(
        "c.x", F.col("c.right").cast("double").alias("label"), "c.apart", (F.pmod(F.xxhash64("c.start", "c.end"), F.lit(4)) > 0).alias("seen"))
    table = written(rows.groupBy("x", "label", "apart", "seen").agg(F.count("*").alias("n")).select(
        "*", *[F.col("x")[i].alias(name) for i, name in enumerate(FEATURES)]), "pii-candidates")
    total = {r["apart"]: r["n"] for r in table.groupBy("apart").agg(F.sum("n").alias("n")).collect()}
    share = F.when(F.col("apart"), min(1.0, WEIGHT / total.get(True, 1))).otherwise(min(1.0, WEIGHT / total.get(False, 1)))
    table = table.withColumn("weight", F.col("n") * share)
    fitted = table.where("seen")
    labels = {r["label"] for r in table.select("label").distinct().collect()}
    if 1.0 not in labels:
        return None
    if len(labels) == 1:
        return Scorer([], [], [0.0] * len(KINDS))
    if fitted.select("label").distinct().count() < 2:
        fitted = table
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(fitted)
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(vectors.select("features", "label", "weight"))
    scorer = Scorer([t._call_java("rootNode") for t in model.trees], list(model.treeWeights), [2.0] * len(KINDS))
    bins = table.where("apart").groupBy("kind", "seen", F.floor(scorer.chance(F.col("x")) * 20).alias("bin")).agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("bin")).collect()
    thresholds = []
    for kind in range(len(KINDS)):
        right = total = 0
        best = 2.0
        own = [r for r in bins if r["kind"] == kind]
        for r in [r for r in own if not r["seen"]] or own:
            right, total = right + r["right"], total + r["n"]
            if right >= precision * total:
                best = r["bin"] / 20
        thresholds.append(best)
    return scorer._replace(thresholds=thresholds)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: its id, ``base`` (the certain spans) and ``spans`` (those and the added ones).

    A span has ``start`` and ``end`` (characters, end exclusive) and ``kind`` (place in ``KINDS``); both lists go
    by start, then kind. Certain spans always stay, even where kinds overlap; an added one overlaps no other.
    Null text counts as empty and has no spans. Repeated rows give repeated results, other columns are
    ignored, and an empty input gives an empty result.
    """
    spans = written(_spans(docs, id_col, text_col), "pii-spans")
    scorer = train(spans)
    added = F.array().cast(_SPAN)
    if scorer:
        least = F.array(*[F.lit(t) for t in scorer.thresholds])
        scored = F.transform(F.filter("loose", lambda c: c["apart"]), lambda c: F.struct((-scorer.chance(c["x"])).alias("p"), c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
        added = _chosen(F.filter(scored, lambda c: -c["p"] >= F.get(least, c["kind"])))
    return spans.select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", added)).alias("spans"))


def written_out(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
