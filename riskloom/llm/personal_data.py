"""Personal data in texts: strict patterns, and boosted trees over loosely matched candidates.

Four strict patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers. Data written in other ways (a phone number without
its country, an address with "(at)") is proposed by loose patterns. Boosted
trees judge each proposal by its format and its surroundings. They learn from examples
whose labels are known: the strict matches of the corpus rewritten in loose ways
with their surroundings kept, harmless numbers (dates, amounts, serial numbers)
in the same places, and filled-in forms of both behind common words. The
threshold is the lowest one whose precision on held-out examples reaches
``PRECISION``.

The trees are turned into one SQL expression, so that finding, scoring and
redacting are column expressions on the documents as they are read: no text is
shuffled. Offsets count code points; ends are exclusive. Null and empty texts
have no spans. Long texts take time in proportion to their length and matches. The forms make examples enough for a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# The strict patterns. Possessive repeats and look-behinds only keep long runs from being tried again and again.
LOCAL = r"A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Loose patterns that propose candidates, and the kind each stands for.
LOOSE = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![\w.+-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){7,18}+(?!\w)",
}
# Words before a number or an address that speak for personal data, and words that speak against it.
CUES = (r"(?i)(?:tel|phone|telefon|teléfono|téléphone|call|fax|mobile?|cell|text me at|my number is|contact|reach me at|mail|write to|"
        r"appelez le|llama al|numéro|número|rufnummer|whatsapp)\W*$")
OTHER_CUES = (r"(?i)(?:order|invoice|item|isbn|serial|version|ticket|id|ref|sku|part|total|since|dated?|page|tracking|account|"
              r"commande|facture|pedido|factura|bestellung|rechnung|no|nr)\W*$")
MARK, STAND_IN = "\u0001", "\u0002"
CONTEXT = 24

# Forms of examples; every # becomes a digit.
PHONE_FORMS = (
    "(###) ###-####", "(###)###-####", "(###) ### ####", "###-###-####", "###.###.####", "### ### ####", "###/###-####", "1-###-###-####",
    "1 (###) ###-####", "0## #### ####", "0### ######", "0###/#######", "0##-#######", "0# ## ## ## ##", "0#.##.##.##.##", "(0##) #######",
    "(0###) ######", "0#### ######", "0## ### ## ##", "0049 ## #######", "0044 #### ######", "001 ### ### ####", "6## ### ###", "9## ## ## ##")
PLAIN_PHONE_FORMS = ("##########", "0##########", "0#########")  # phone numbers behind a cue, serial numbers elsewhere
EMAIL_FORMS = (
    "ann#.lee (at) mail# (dot) example (dot) com", "jo_# [at] example [dot] org", "k.m## (at) host#.example.net", "info# @ example.com",
    "s.ruiz#(at)correo.example.es", "max# [at] post.example.de", "lea## @ mail . example . fr", "bob#(at)example(dot)com")
HARMLESS_FORMS = (
    "20##-0#-1#", "19##-1#-2#", "1#.0#.20##", "2#.1#.19##", "0#/1#/20##", "1#/2#/19##", "20##/0#/2#", "20##-0#-1# 1#", "20##-20##", "19##-20##", "19## 20## 20##",
    "20##0#1#", "########", "#########", "############", "##############", "#################", "978-#-##-######-#", "978-#-####-####-#", "#-###-#####-#",
    "#.########", "0.##########", "######.##", "#######.##", "## ### ###", "# ### ### ###", "#.###.###.###", "###-#######-#######", "##-#####-##", "#.##.###.####",
    "## ## ## ##", "#00 #00 #00", "# # # # # # # # #", "#### #### ####", "####/########", "########-###", "####-####", "#### ####",
    "# @ #.##", "## @ ##.##", "doors (at) 1#.##", "thanks @ann.lee#", "see @news.today", "x @module.name")
CARD_FORMS = ("####.####.####.####", "####/####/####/####", "####  ####  ####  ####")  # the checksum tells cards from other numbers
CUE_WORDS = ("call ", "please phone ", "Tel.: ", "Telefon: ", "fax ", "my number is ", "mobile: ", "contact: ", "reach me at ", "appelez le ", "llama al ")
OTHER_WORDS = ("order ", "invoice no. ", "item ", "ISBN ", "ticket #", "id: ", "serial ", "total ", "dated ", "Rechnung Nr. ", "pedido ")
PLAIN_WORDS = ("", "it was ", "and then, ", "the town ", "(", "nous avons ", "wir haben ", "de la casa ")
BLOCK = 256  # pieces or spans of a text that are gathered at a time; even
NEAR = 32  # candidates and spans that are compared with each other at a time
FILLED = 40  # examples of each form and group of words

# Documents whose strict matches the trees may learn from, on average; a fixed share of all ids, chosen by hash.
TRAINING_DOCS = 40_000
PRECISION = 0.98


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column, size: int = BLOCK) -> Column:
    """An array cut into arrays of ``size`` items. Folds copy what they gather, so they work on a block at a time."""
    return F.transform(F.sequence(F.lit(0), ((F.size(items) - 1) / size).cast("int")), lambda b: F.slice(items, b * size + 1, size))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of all values before each one, from 0."""
    return F.aggregate(values, F.array(F.lit(0)), lambda made, value: F.concat(made, F.array(join(F.element_at(made, -1), value))))


def _found(text: Column, pattern: str) -> Column:
    """All matches, left to right: array of (start, end, value, before, after)."""
    # marks around every match cut the text into pieces: between, match, between, ...
    pieces = F.split(F.regexp_replace(F.translate(text, MARK, STAND_IN), pattern, f"{MARK}$0{MARK}"), MARK)

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        kept = F.when(state["is_match"], F.concat(state["spans"], F.array(F.struct(
            state["at"].alias("start"), end.alias("end"), piece.alias("value"),
            state["before"].alias("before"), F.lit("").alias("after"))))).otherwise(state["spans"])
        return F.struct(end.alias("at"), (~state["is_match"]).alias("is_match"),
                        F.right(piece, F.lit(CONTEXT)).alias("before"), kept.alias("spans"))

    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def locate(pieces: Column, blocks: Column, starts: Column) -> Column:
        def of_block(block: Column, b: Column) -> Column:  # an even number of pieces before it, so it starts between matches
            before = F.right(F.coalesce(F.get(pieces, b * BLOCK - 1), F.lit("")), F.lit(CONTEXT))
            start = F.struct(F.get(starts, b).alias("at"), F.lit(False).alias("is_match"), before.alias("before"), none.alias("spans"))
            return F.aggregate(block, start, step, lambda state: state["spans"])
        return F.flatten(F.transform(blocks, of_block))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, piece: n + F.length(piece))

    return _let(pieces, lambda pieces: _let(_blocks(pieces), lambda blocks: _let(
        _running(F.transform(blocks, length), Column.__add__), lambda starts: locate(pieces, blocks, starts))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """The checksum of payment cards: every second digit from the right counts double."""
    digits = F.reverse(_digits(value))
    total = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0),
        lambda sum_, i: sum_ + F.when(i % 2 == 1, F.coalesce(F.substring(digits, i, F.lit(1)).try_cast("int"), F.lit(0)))
        .otherwise(F.coalesce((2 * F.substring(digits, i, F.lit(1)).try_cast("int") - 1) % 9 + 1, F.lit(0))))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|25[6-9]|2[6-9][0-9]|[3-9][0-9]{2})(?:\.|$)")
    if kind == "card":
        return F.when(count.between(12, 19), _luhn(value)).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def _spans(kind: str, found: Column) -> Column:
    """Matches as (start, order of the kind, end), which sort as they are listed."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def strict_spans(text: Column) -> Column:
    """All strict matches in order of start and kind: array of (start, kind, end)."""
    possible = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"),
                "phone": text.contains("+")}

    def of_kind(kind: str) -> Column:
        return F.when(possible[kind], _spans(kind, F.filter(
            _found(text, STRICT[kind]), lambda m: _valid(kind, m["value"]))))

    each = map(of_kind, KINDS)
    return F.sort_array(F.flatten(F.array_compact(F.array(*each))))


def loose_candidates(text: Column) -> Column:
    """What the loose patterns propose: array of (kind, found)."""
    possible = {"email": text.rlike(r"@|[(\[]at[)\]]"), "phone": text.rlike("[0-9]")}

    def of_kind(kind: str) -> Column:
        return F.when(possible[kind], F.transform(_found(text, LOOSE[kind]), lambda m: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), m.alias("found"))))

    each = map(of_kind, LOOSE)
    return F.flatten(F.array_compact(F.array(*each)))


def features(candidate: Column) -> dict[str, Column]:
    """Format and surroundings of a candidate, as numbers."""
    found = candidate["found"]
    value, before = found["value"], found["before"]
    runs = F.transform(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.length)

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)).cast("double")

    return {
        "kind": candidate["kind"].cast("double"), "length": F.length(value).cast("double"),
        "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "groups": count("[0-9]+"),
        "spaces": count(r"\x20"), "dots": count(r"\."), "dashes": count("-"), "brackets": count(r"[()]"),
        "three_first": value.rlike(r"^\(?[0-9]{3}\b").cast("double"), "four_last": value.rlike(r"\b[0-9]{4}$").cast("double"),
        "slashes": count("/"), "year": value.rlike(r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:[^0-9]|$)").cast("double"),
        "zero_first": value.rlike(r"^\(?0[0-9]").cast("double"),
        "longest": F.coalesce(F.array_max(runs), F.lit(0)).cast("double"), "shortest": F.coalesce(F.array_min(runs), F.lit(0)).cast("double"),
        "spelled": value.rlike(r"[(\[]at[)\]]").cast("double"), "mention": value.rlike(r"\x20@[^\x20]").cast("double"),
        "named_host": value.rlike(r"[A-Za-z]{2,}$").cast("double"),
        "checksum": F.when(count("[0-9]").between(12, 19), _luhn(value)).otherwise(False).cast("double"),
        "cue": before.rlike(CUES).cast("double"), "other_cue": before.rlike(OTHER_CUES).cast("double"),
    }


def _overlaps(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < end) & (start < s["end"]))


def trees_as_column(model: GBTClassificationModel, values: list[Column]) -> Column:
    """The model's probability of class 1 as a column expression over its features."""
    def column(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(values[split.featureIndex()] <= float(split.threshold()), column(node.leftChild())).otherwise(
            column(node.rightChild()))

    margin = reduce(lambda a, b: a + b, (
        weight * column(tree._call_java("rootNode")) for tree, weight in zip(model.trees, model.treeWeights, strict=True)))
    return 1 / (1 + F.exp(-2 * margin))


def _fill(form: Column, *seed: Column) -> Column:
    """The form with a digit, drawn by hash, for every #."""
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c == "#", F.pmod(F.xxhash64(i, *seed), F.lit(10)).cast("string")).otherwise(c)), "")


def _one_of(choices: tuple[str, ...], *seed: Column) -> Column:
    return F.array(*map(F.lit, choices))[F.pmod(F.xxhash64(*seed), F.lit(len(choices))).cast("int")]


def filled_examples(spark: SparkSession) -> DataFrame:
    """Examples (before, value, label) from the forms."""
    groups = [(PHONE_FORMS, CUE_WORDS, 1), (PHONE_FORMS, PLAIN_WORDS, 1), (PLAIN_PHONE_FORMS, CUE_WORDS, 1),
              (PLAIN_PHONE_FORMS, PLAIN_WORDS, 0), (PLAIN_PHONE_FORMS, OTHER_WORDS, 0), (EMAIL_FORMS, CUE_WORDS + PLAIN_WORDS, 1),
              (HARMLESS_FORMS, OTHER_WORDS, 0), (HARMLESS_FORMS, PLAIN_WORDS, 0), (CARD_FORMS, CUE_WORDS + PLAIN_WORDS, None)]
    def of_group(number: int, forms: tuple[str, ...], words: tuple[str, ...], label: int | None) -> DataFrame:
        # one number in ten passes the checksum by chance
        rows = spark.range(0, FILLED * (10 if label is None else 1), 1, 1).select("id", F.explode(F.array(*map(F.lit, forms))).alias("form"))
        seed = (F.lit(number), F.col("id"), F.col("form"))
        rows = rows.select(_one_of(words, *seed).alias("before"), _fill(F.col("form"), *seed).alias("value"))
        return rows.withColumn("label", (_luhn(F.col("value")) if label is None else F.lit(label)).cast("double"))

    return reduce(DataFrame.union, (of_group(i, *group) for i, group in enumerate(groups)))


def rewritten_examples(texts: DataFrame) -> DataFrame:
    """Examples (before, value, label) from the strict matches in ``body``, each also with a harmless number in its place."""
    body = F.col("body")
    phones = F.when(body.contains("+"), F.filter(_found(body, STRICT["phone"]), lambda m: _valid("phone", m["value"])))
    emails = F.when(body.contains("@"), _found(body, STRICT["email"]))
    found = texts.select(F.explode(F.flatten(F.array_compact(F.array(phones, emails)))).alias("m")).select("m.before", "m.value")
    value = F.col("value")
    spelled = F.regexp_replace(F.regexp_replace(value, "@", " (at) "), r"\.(?=[A-Za-z0-9-]+$)", " (dot) ")
    domestic = F.regexp_replace(value, r"^\+[0-9]{1,3}(?![0-9])[\x20.-]?", "")  # without sign and country
    loose = F.when(value.contains("@"), spelled).when(domestic.rlike("^[(0-9].*[^0-9]"), domestic)
    return found.select("before", F.explode(F.array(
        F.struct(loose.alias("value"), F.lit(1.0).alias("label")),
        F.struct(_fill(_one_of(HARMLESS_FORMS, "before", "value"), F.col("before"), value).alias("value"), F.lit(0.0).alias("label"))
    )).alias("e")).select("before", "e.*").where("value IS NOT NULL")


def train_judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                training_docs: int = TRAINING_DOCS) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees that judge candidates, and their threshold; None if no threshold is precise enough.

    They learn from the forms and from about ``training_docs`` documents, picked
    by a hash of the id, and are calibrated on a fifth of the examples that they have not seen.
    """
    share = max(1, docs.count() // training_docs)
    picked = docs.where(F.pmod(F.xxhash64(id_column), F.lit(share)) == 0).select(F.col(text_column).alias("body"))
    labelled = filled_examples(docs.sparkSession).union(rewritten_examples(picked))
    # proposed as in any text; what the words before the value hold has no label
    proposed = labelled.select("label", F.length("before").alias("begin"), (F.pmod(F.xxhash64("before", "value"), F.lit(5)) == 0).alias("held_out"),
                               F.explode(loose_candidates(F.concat("before", "value", F.lit(" ")))).alias("c"))
    named = features(F.col("c"))
    examples = proposed.where("c.found.end > begin").select("held_out", "label", *(v.alias(k) for k, v in named.items())).coalesce(
        docs.sparkSession.sparkContext.defaultParallelism).checkpoint()
    ready = VectorAssembler(inputCols=list(named), outputCol="features").transform(examples)
    model = GBTClassifier(maxIter=12, maxDepth=5, seed=7, stepSize=0.3).fit(ready.where("NOT held_out"))
    scored = model.transform(ready.where("held_out")).select(
        "label", F.floor(vector_to_array("probability")[1] * 20).alias("bin"))
    true = examined = 0
    threshold = None
    for row in sorted(scored.groupBy("bin").agg(F.sum("label").alias("true"), F.count("label").alias("all")).collect(), reverse=True):
        true, examined = true + row["true"], examined + row["all"]
        if true >= PRECISION * examined:
            threshold = row["bin"] / 20
    return None if threshold is None else (model, max(0.5, threshold))


def personal_spans(text: Column, strict: Column, judge: tuple[GBTClassificationModel, float] | None) -> Column:
    """Strict spans, and the candidates beside them that the trees accept."""
    if judge is None:
        return strict
    model, threshold = judge
    names = list(features(F.col("c")))

    def reach(items: Column, place: Callable[[Column], Column]) -> Column:
        """Blocks of items with the stretch of text that each covers."""
        return F.transform(_blocks(items, NEAR), lambda block: F.struct(
            F.array_min(F.transform(block, lambda i: place(i)["start"])).alias("start"),
            F.array_max(F.transform(block, lambda i: place(i)["end"])).alias("end"), block.alias("items")))

    def not_in(spans: Column) -> Column:  # candidates are compared with the spans of the blocks that theirs meets only
        def of_block(block: Column) -> Column:
            near = F.flatten(F.transform(F.filter(spans, lambda s: (s["start"] < block["end"]) & (block["start"] < s["end"])), lambda s: s["items"]))
            return _let(near, lambda near: F.filter(block["items"], lambda c: ~_overlaps(near, c["found"]["start"], c["found"]["end"])))
        # evaluated once, not for each block
        return _let(loose_candidates(text), lambda found: F.flatten(F.transform(reach(found, lambda c: c["found"]), of_block)))

    beside = _let(reach(strict, lambda s: s), not_in)
    measured = F.transform(beside, lambda c: F.struct(
        c.alias("c"), F.struct(*(v.alias(k) for k, v in features(c).items())).alias("f")))
    accepted = F.filter(measured, lambda m: trees_as_column(model, [m["f"][name] for name in names]) >= threshold)
    added = F.transform(accepted, lambda m: F.struct(
        m["c"]["found"]["start"].alias("start"),
        F.when((m["f"]["checksum"] == 1) & (m["f"]["digits"] >= 13) & (m["f"]["zero_first"] == 0), KINDS.index("card"))
        .otherwise(m["c"]["kind"]).alias("kind"),
        m["c"]["found"]["end"].alias("end")))
    return F.sort_array(F.concat(strict, added))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the number of strict spans of each kind, and the lists of spans.

    ``base`` holds the strict spans, ``spans`` all of them, as kind:start:end.
    """
    judge = train_judge(docs, id_column, text_column)
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column), text.alias("body"), strict_spans(text).alias("strict"))

    def count(kind: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")

    return found.select(id_column, *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
                        listed(F.col("strict")).alias("base"),
                        listed(personal_spans(F.col("body"), F.col("strict"), judge)).alias("spans"))


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in square brackets; other columns stay."""
    judge = train_judge(docs, id_column, text_column)
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    text = F.col(text_column)
    strict, spans = "__strict_spans", "__all_spans"

    def replace(body: Column, blocks: Column, starts: Column) -> Column:
        """The text with each block of spans replaced in the stretch from the last span before it to its own last end."""
        def of_block(block: Column, b: Column) -> Column:
            first = F.get(starts, b)
            stretch = F.substring(body, first + 1, F.get(starts, b + 1) - first)

            def fold(stretch: Column) -> Column:
                def step(state: Column, span: Column) -> Column:
                    # a span that starts inside the one before only extends it
                    apart = span["start"] >= state["at"]
                    between = F.substring(stretch, state["at"] - first + 1, span["start"] - state["at"])
                    return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                                    F.when(apart, F.concat(state["out"], between, names[span["kind"]])).otherwise(state["out"]).alias("out"))
                return F.aggregate(block, F.struct(first.alias("at"), F.lit("").alias("out")), step, lambda state: state["out"])
            return _let(stretch, fold)
        return F.concat(F.array_join(F.transform(blocks, of_block), ""), F.substring(body, F.element_at(starts, -1) + 1, F.length(body)))

    def replace_all(body: Column, blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda span: span["end"])))
        return _let(_running(ends, F.greatest), lambda starts: replace(body, blocks, starts))

    found = docs.withColumn(strict, strict_spans(text))
    found = found.withColumn(spans, personal_spans(text, F.col(strict), judge))
    clean = F.when(F.size(spans) > 0, _let(_blocks(F.col(spans)), lambda blocks: replace_all(text, blocks))).otherwise(text)
    return found.select(*(clean.alias(c) if c == text_column else F.col(c) for c in docs.columns))
