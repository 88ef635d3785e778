"""Find credentials in texts, and tell them from harmless look-alikes with a random forest.

A finding is a run of 16 or more letters, digits and ``+ / _ -`` with at least one
digit, or the whole value, quoted or up to the next blank, that is assigned to a
credential's name, whatever its length and signs. Checksums, commits, order numbers
and generated names look the same, so a forest judges every finding by its length, its
changes between kinds of characters, how much of it consists of the corpus's frequent
words or can be read at all, whether it is part of a path, and which words stand before it.

Only exact formats are settled without the forest: keys of well-known services,
passwords, numbers, UUIDs and placeholders. The forest is trained by Spark on a bounded
number of findings of each label (:data:`TRAINING_FINDINGS`), drawn from all documents
so that rare credentials count. Copies of them in other places teach it that the same
characters are a secret after "token" and none after "commit" or within a path. It becomes a SQL
expression: texts are judged where they lie, without a shuffle. Without labels of both
kinds there is nothing to learn; the labels themselves decide then, and findings
without one count as credentials.

Missing and empty texts have no findings. A finding that occurs twice in a text is
two findings.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, sample_of, stored

SECRET_FROM = 0.5
REDACTED = "[secret removed]"

# Credentials that do not occur by chance: removed wherever they are repeated.
UNLIKELY = r"^(?=.*\p{L})(?=.*[^\p{L}\s]).{8,}$"

# Characters looked at on either side of a finding.
CONTEXT = 60

# Names that credentials are given, in any letter case.
CREDENTIAL_NAMES = (
    "access", "api", "auth", "bearer", "cert", "credential", "key", "passphrase", "passwd", "password", "pin", "private",
    "pwd", "secret", "session", "signature", "token",
)
# Names of things that look like credentials.
HARMLESS_NAMES = (
    "build", "checksum", "commit", "digest", "doi", "etag", "fingerprint", "hash", "id", "invoice", "isbn", "md5", "order", "release",
    "revision", "sha", "sha1", "sha256", "sha512", "sum", "tracking", "uuid", "version",
)
# Those that also end ordinary words, such as monkey or concert, begin a word or follow another name.
_WITHIN_WORDS = ("access", "api", "auth", "cert", "key", "pin", "private", "session")
_NAME = (
    rf"(?:(?i:{'|'.join(n for n in CREDENTIAL_NAMES if n not in _WITHIN_WORDS)})"
    rf"|(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=(?i:{'|'.join(CREDENTIAL_NAMES)})))(?i:{'|'.join(_WITHIN_WORDS)}))"
)
# The end of a credential's name and an assignment to it. Bounded, so that it can stand in a look-behind.
_GIVEN = rf"{_NAME}[\"'`\]]{{0,2}}[ \t]{{0,3}}(?:=>?|:=?)[ \t]{{0,3}}"
# Cheap look-behinds come first: most positions fail there.
_AFTER = r"(?<=[=:]>?[ \t]{0,3}"
_QUOTED = "|".join(rf"(?<={q}){_AFTER}{q})(?<={_GIVEN}{q})(?:\\.|[^{q}\\\n])++(?={q})" for q in "\"'`")
# Up to the next blank or parameter of an address, without closing signs.
_UNQUOTED = (
    rf"{_AFTER})(?<={_GIVEN})(?![\"'`=>:\s])(?:(?!&[\w.-]{{1,40}}=|[\"'`.,;:!?)\]}}>]{{0,4}}(?:\s|\z))\S)++"
)
_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
CANDIDATE = rf"(?<=[=:]|[=:>\"'` \t][>\"'` \t])(?:{_QUOTED}|{_UNQUOTED})|{_RUN}"

# Those whose values people choose: words and short numbers too.
PASSWORD_NAMES = ("passphrase", "passwd", "password", r"\bpin", "pwd")
# Values that stand for another or for none.
PLACEHOLDER = (
    r"(?i)^(?:none|null|nil|true|false|undefined|required|optional|str|string|int|integer|bytes|bool|\W*|x+|<.*>?|\$\{?\w+\}?|\{+.*\}*|%\w"
    r"|[a-z_]+(?:\.[a-z_]+)*[(\[].*|(?:self|os|process|config|settings)\..*)$"
)
# How keys of well-known services, and signed tokens, begin.
KEY_FORMAT = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[opsur]_[A-Za-z0-9]{16}|github_pat_|glpat-|xox[abeoprs]-|[rs]k_(?:live|test)_|sk-[A-Za-z0-9_-]{16}"
    r"|AIza[A-Za-z0-9_-]{30}|npm_[A-Za-z0-9]{20}|hf_[A-Za-z0-9]{20}|eyJ[A-Za-z0-9_-]{10})"
)
# Words and numbers joined by signs, as in names, dates and UUIDs.
_WORD = r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)[0-9]{0,4}+|[0-9]++)"
WORDY = rf"^[+/_-]*+{_WORD}(?:[+/_-]++{_WORD})*+[+/_-]*+$|^[0-9A-Fa-f]{{8}}(?:-[0-9A-Fa-f]{{4}}){{3}}-[0-9A-Fa-f]{{12}}$"

# Numbers, dates and UUIDs.
_NUMBER = r"^[0-9+/_-]+$|^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"

TRAINING_FINDINGS = 2000
# How many of the corpus's most frequent words make the dictionary, and how many words before findings are learned.
DICTIONARY_WORDS = 2000
LEARNED_WORDS = 500
# Words looked at before a finding.
WORDS_BEFORE = 4
TREES = 25
DEPTH = 6
SEED = 7

_KINDS = ("[a-z]", "[A-Z]", "[0-9]", "[+/_-]")
_CHANGE = "|".join(f"(?<={a})(?={b})" for a in _KINDS for b in _KINDS if a != b)

SHAPE = ("length", "changes", "digits", "distinct", "covered", "readable", "in_path")
# The last word before a finding and all of them: 1 for each that stands before credentials, -1 before look-alikes.
FEATURES = (*SHAPE, "nearest", "near")


@dataclass(frozen=True)
class Forest:
    """What was learned: trees as Spark prints them, the dictionary, and hashes of the words that tell what follows."""

    trees: str
    dictionary: tuple[str, ...] = ()
    credential_words: tuple[int, ...] = ()
    harmless_words: tuple[int, ...] = ()


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(text: Column) -> Column:
    """A struct of the ``values`` of a text's findings and the texts ``around`` them, one more."""
    some = text.rlike(CANDIDATE)
    values = F.when(some, F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return F.struct(values.alias("values"), F.when(some, F.split(text, CANDIDATE)).otherwise(F.array(text)).alias("around"))


def _findings(pieces: Column) -> Column:
    values, around = pieces["values"], pieces["around"]

    def finding(value: Column, k: Column) -> Column:
        # What comes before may begin within the finding before.
        before = F.concat(F.right(F.coalesce(F.get(values, k - 1), F.lit("")), F.lit(CONTEXT)), F.get(around, k))
        return F.struct(
            value.alias("value"), F.right(before, F.lit(CONTEXT)).alias("before"),
            F.left(F.get(around, k + 1), F.lit(CONTEXT)).alias("after"),
        )

    return F.transform(values, finding)


def findings_in(text: Column) -> Column:
    """The findings of a text in order: structs of ``value``, ``before`` and ``after``."""
    return _once(_pieces(text), _findings)


def dictionary_of(docs: DataFrame, text: str = "text") -> tuple[str, ...]:
    """The most frequent words of four letters or more in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\p{L}{4,}"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word")
    return tuple(r.word for r in counts.limit(DICTIONARY_WORDS).collect())


def _shape(finding: Column, dictionary: tuple[str, ...]) -> dict[str, Column]:
    value, before, after = (finding.getField(n) for n in ("value", "before", "after"))
    length = F.length(value).cast("double")
    # Short words count where signs part them.
    letters = lambda parts, chosen: F.length(F.array_join(F.filter(F.regexp_extract_all(value, F.lit(parts), F.lit(0)), chosen), "")) / length
    words = "(?<![A-Za-z0-9])[a-z]{2,}(?![A-Za-z0-9])|[A-Z][a-z]{3,}|[a-z]{4,}"
    # Slashes and dots alone make no path: keys in base64 and signed tokens have them too. Parameters of an address are none either.
    in_path = (
        before.rlike(r"://\S*$|[A-Za-z]{3,}[.@#\\]$") & ~before.rlike(rf"eyJ[\w-]+\.(?:[\w-]+\.)?$|[?&;][\w.-]*{_NAME}=$")
        | after.rlike(r"^(?:\.[a-z]{2,4}[0-9]?(?![\w-])|@[\w-]+\.\w)") | value.rlike("(?:^|/)[A-Z]?[a-z]{3,}/|/[A-Z]?[a-z]{3,}$")
    )
    return {
        "length": length,
        "changes": F.regexp_count(value, F.lit(_CHANGE)) / length,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "covered": letters("[A-Z]?[a-z]{2,}|[A-Z]{3,}", lambda part: F.lower(part).isin(*dictionary)) if dictionary else F.lit(0.0),
        "readable": letters(words, lambda part: part.rlike("[aeiouy]")),
        "in_path": in_path.cast("double"),
    }


def _words_before(finding: Column) -> Column:
    """Hashes of the last words before a finding, the nearest one first."""
    words = F.regexp_extract_all(F.lower(finding["before"]), F.lit(r"\p{L}{2,}[0-9]*"), F.lit(0))
    return F.transform(F.slice(F.reverse(words), 1, WORDS_BEFORE), lambda word: F.xxhash64(word))


def _seen(finding: Column, dictionary: tuple[str, ...]) -> Column:
    """All that is needed to learn from a finding and to judge it, without its characters."""
    shape = F.struct(*[c.alias(n) for n, c in _shape(finding, dictionary).items()])
    return _once(shape, lambda x: F.struct(
        *[x[n].alias(n) for n in SHAPE], _words_before(finding).alias("words"),
        settled(finding, x).alias("settled"), known_label(finding, x).alias("label"),
    ))


def _is_given(finding: Column) -> Column:
    return finding["before"].rlike(rf"{_GIVEN}[\"'`]?$")


def settled(finding: Column, shape: Column) -> Column:
    """1 for known key formats, a user's password in an address and values given as passwords, 0 for numbers, UUIDs and
    placeholders; null for all that the forest judges."""
    value, before, after = (finding.getField(n) for n in ("value", "before", "after"))
    password = before.rlike(rf"(?i)(?:{'|'.join(PASSWORD_NAMES)})[\"'`\]]{{0,2}}[ \t]{{0,3}}(?:=>?|:=?)[ \t]{{0,3}}[\"'`]?$")
    # Prose, or a type, a constant or a variable in code, says nothing secret.
    empty = value.rlike(PLACEHOLDER) | (before.rlike(r":[ \t]+$") & value.rlike(r"^\p{L}+$"))
    login = before.rlike(r"://[^\s/@]*:$") & after.startswith("@")
    return (
        F.when(value.rlike(KEY_FORMAT) | login, 1.0).when(_is_given(finding) & empty, 0.0)
        .when(password & (shape["covered"] <= 0.5), 1.0).when(value.rlike(_NUMBER), 0.0)
    )


def known_label(finding: Column, shape: Column) -> Column:
    """The label to learn from: 1 for random-looking values given to a credential's name, 0 for paths, names, words and
    what follows a harmless name. Null where that is in doubt."""
    value, before = finding["value"], finding["before"]
    harmless = before.rlike(rf"(?i)(?<![A-Za-z])(?:{'|'.join(HARMLESS_NAMES)})[^\p{{L}}0-9]{{1,4}}$")
    readable = value.rlike(WORDY) | (shape["covered"] > 0.5) | (shape["readable"] > 0.5)
    random = value.rlike(r"^(?=.*[0-9])(?=.*\p{L})\S{6,}$")
    return F.coalesce(settled(finding, shape), F.when(readable | (shape["in_path"] == 1) | harmless, 0.0).when(_is_given(finding) & random, 1.0))


def _features(seen: Column, forest: Forest) -> Column:
    def side(word: Column) -> Column:
        return F.when(word.isin(*forest.credential_words), 1.0).when(word.isin(*forest.harmless_words), -1.0).otherwise(0.0)

    sides = F.transform(seen["words"], side)
    return _once(sides, lambda x: F.struct(
        *[seen[n].alias(n) for n in SHAPE], F.coalesce(F.get(x, F.lit(0)), F.lit(0.0)).alias("nearest"),
        F.aggregate(x, F.lit(0.0), lambda total, one: total + one).alias("near"),
    ))


def _score(seen: Column, forest: Forest) -> Column:
    trees = forest.trees.split("\n  Tree ")[1:]
    if not trees:
        return F.coalesce(seen["label"], F.lit(1.0))
    return F.coalesce(seen["settled"], _once(_features(seen, forest), lambda x: _average([_tree_column(tree, x) for tree in trees])))


def score_of(finding: Column, forest: Forest | float) -> Column:
    """1 or 0 where the format settles it, else the share of trees that take the finding for a credential.

    A number in place of the forest is the score of every finding.
    """
    if isinstance(forest, float):
        return F.lit(forest)
    return _once(_seen(finding, forest.dictionary), lambda seen: _score(seen, forest))


def _average(columns: list[Column]) -> Column:
    total = columns[0]
    for column in columns[1:]:
        total = total + column
    return total / len(columns)


def _tree_column(text: str, features: Column) -> Column:
    """A tree as Spark prints it, as nested conditions."""
    lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|(Else)|Predict: (\S+)", text))

    def node() -> Column:
        feature, limit, otherwise, leaf = next(lines)
        if otherwise:
            return node()
        if leaf:
            return F.lit(float(leaf))
        below = node()
        return F.when(features[FEATURES[int(feature)]] <= float(limit), below).otherwise(node())

    return node()


def _with_what_ifs(sample: DataFrame, copies: int) -> DataFrame:
    """Findings, and copies of them as they would look elsewhere.

    Random characters are a secret after a credential's name or on their own, but none
    after a harmless name, within a path, or if they could be read. What is harmless
    stays so after any word.
    """
    def pick(names: tuple[str, ...], salt: int) -> Column:
        hashes = F.array(*[F.xxhash64(F.lit(name)) for name in names])
        return F.array(F.get(hashes, F.pmod(F.xxhash64("draw", "copy", F.lit(salt)), F.lit(len(names))).cast("int")))

    def case(label: float, words: Column, readable: Column = F.col("readable"), in_path: Column = F.col("in_path")) -> Column:
        return F.struct(F.lit(label).alias("label"), words.alias("words"), readable.alias("readable"), in_path.alias("in_path"))

    own, alone, given = F.col("words"), F.array().cast("array<bigint>"), pick(CREDENTIAL_NAMES, 1)
    read = 0.5 + F.pmod(F.xxhash64("draw", "copy"), F.lit(50)) / 100
    secret = F.array(
        case(1.0, own), case(1.0, given), case(1.0, alone), case(0.0, pick(HARMLESS_NAMES, 2)),
        case(0.0, alone, read), case(0.0, given, read), case(0.0, alone, in_path=F.lit(1.0)),
    )
    harmless = F.array(case(0.0, own), case(0.0, given))
    repeated = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, copies).otherwise(1))))
    cases = repeated.select(*SHAPE, F.explode(F.when(F.col("label") == 1, secret).otherwise(harmless)).alias("case"))
    return cases.select(*[f"case.{n}" if n in ("readable", "in_path") else n for n in SHAPE], "case.label", "case.words")


def _telling_words(cases: DataFrame) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Words that stand nearly always before credentials, and those that do before look-alikes of the same shape."""
    words = cases.where("in_path = 0 and readable <= 0.5 and covered <= 0.5").select("label", F.explode(F.array_distinct("words")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).where("n >= 10 and (share <= 0.1 or share >= 0.9)")
    found = counts.orderBy(F.desc("n"), "word").limit(LEARNED_WORDS).collect()
    return tuple(r.word for r in found if r.share > 0.5), tuple(r.word for r in found if r.share < 0.5)


def train_forest(labelled: DataFrame, dictionary: tuple[str, ...] = ()) -> Forest | float:
    """Learn from rows of ``label`` (1 credential, 0 not), ``settled``, the shape, ``words`` and ``draw``, a hash that picks the rows to learn from.

    A forest without trees if only one label occurs, 1 if there are no rows.
    """
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Forest("", dictionary) if counts else 1.0
    # Look-alikes that their format settles never come before the forest, and would only teach it that short runs are harmless.
    parts = [sample_of(labelled.filter(rows), TRAINING_FINDINGS, "draw").drop("settled") for rows in ("label = 0 and settled is null", "label = 1")]
    # Rare credentials count as much as frequent ones.
    copies = TRAINING_FINDINGS // min(counts[1.0], TRAINING_FINDINGS)
    # One partition, so that the forest does not depend on how the corpus is cut.
    cases = _with_what_ifs(parts[0].union(parts[1]), copies).repartition(1).sortWithinPartitions("label", *SHAPE, "words").cache()
    words = _telling_words(cases)
    sample = cases.select("label", _features(F.struct(*SHAPE, "words"), Forest("", dictionary, *words)).alias("f")).select("label", "f.*")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="0.7")
    model = forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample))
    cases.unpersist()
    return Forest(model.toDebugString, dictionary, *words)


def _judged_once(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, Forest | float]:
    """All findings as they are seen, written once and without their characters, and the forest learned from them."""
    dictionary = dictionary_of(docs, text)
    found = docs.select(F.col(key).alias("key"), F.posexplode(findings_in(F.col(text))).alias("number", "finding"))
    value = F.col("finding.value")
    seen = stored(found.select(
        "key", "number", F.length(value).alias("characters"), F.sha2(value, 256).alias("value_sha256"),
        _seen(F.col("finding"), dictionary).alias("seen"),
    ), "findings")
    labelled = seen.select("seen.*", F.xxhash64("key", "number", "value_sha256").alias("draw")).where("label is not null")
    return seen, train_forest(labelled.select(*SHAPE, "words", "settled", "label", "draw"), dictionary)


def forest_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Forest | float:
    """A forest trained on findings of ``docs`` whose label is beyond doubt."""
    return _judged_once(docs, key, text)[1]


def scan(docs: DataFrame, forest: Forest | float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every finding of every text: ``key``, its number in the text, ``value``, ``before``, ``after``, ``score``."""
    found = docs.select(F.col(key), F.posexplode(findings_in(F.col(text))).alias("number", "finding"))
    return found.select(key, "number", "finding.*", score_of(F.col("finding"), forest).alias("score"))


def redact(docs: DataFrame, forest: Forest | float, text: str = "text") -> DataFrame:
    """``docs`` with :data:`REDACTED` in place of every credential; all else stays as it is.

    A credential too long and mixed to be there by chance is removed wherever the text repeats it.
    """

    def clean(x: Column, secret: Column) -> Column:
        shown = F.transform(x["values"], lambda v, k: F.concat(F.when(F.get(secret, k), REDACTED).otherwise(v), F.get(x["around"], k + 1)))
        rest = F.concat(F.get(x["around"], F.lit(0)), F.array_join(shown, ""))
        known = F.array_distinct(F.filter(x["values"], lambda v, k: F.get(secret, k) & v.rlike(UNLIKELY)))
        return F.aggregate(known, rest, lambda rest, value: F.replace(rest, value, F.lit(REDACTED)))

    def judge(x: Column) -> Column:
        return F.transform(_findings(x), lambda finding: score_of(finding, forest) >= SECRET_FROM)

    cleaned = _once(_pieces(F.col(text)), lambda x: _once(judge(x), lambda secret: clean(x, secret)))
    return docs.withColumn(text, F.when(F.col(text).rlike(CANDIDATE), cleaned).otherwise(F.col(text)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding in the documents with the forest's verdict; the credential itself only as its SHA-256."""
    seen, forest = _judged_once(read(spark, folder, "documents", "doc_id", "text"), "doc_id", "text")
    score = F.lit(forest) if isinstance(forest, float) else _score(F.col("seen"), forest)
    return seen.select(F.col("key").alias("doc_id"), "number", F.col("characters").alias("length"), "value_sha256", score.alias("score")).withColumn(
        "secret", F.col("score") >= SECRET_FROM
    )
