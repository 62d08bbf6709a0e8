"""Finds leaked credentials in documents and removes the false alarms with a random forest.

Candidates are all values assigned to a credential word (``password=...``), of
any length and with any punctuation, and everywhere else long runs of key-like
characters that are no plain words. An assigned value ends at its closing quote
or, without quotes, at white space. A random forest, trained on findings
labelled as real or harmless, judges each candidate by
its length, its changes between digits, capitals and small letters, how much of
it dictionary words cover, the path of the document, and the words around it.
The trained trees become nested CASE expressions, so scanning is one pass of
Spark SQL functions over the texts, without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ISSUERS = r"AKIA|ASIA|AIza|gh[opsu]_|glpat-|xox[abp]-|sk-|sk_live_"
# A credential word with what may follow it in a name, and the sign or word that assigns a value.
_ASSIGNED = (
    r"(?=[PpSsTtAaCcBbKkMmJj])(?i:pass(?:word|wd|phrase|code|wort)|(?<![a-z])pass|pwd|secret|token|(?:api|access|private)[_. \-]?key|credential"
    r"|(?<![a-z])auth(?:orization)?|bearer|kennwort|mot de passe|contrase[ñÑ]a|(?<![a-z])(?:clave|jeton))"
    r"(?:[sS]?(?:[_.\-0-9][\w.\-]*+)?|(?<=[a-z])[A-Z]\w*+)[\"'\])]{0,2}"
    r"(?:\s{0,3}(?::=|=>|={1,3}|:)\s{0,3}|\s{1,3}is:?\s{1,3})(?:(?i:bearer|basic)\s{1,3})?"
)
_VALUE = (
    r"(?:(?<=\")[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+(?<!\")(?=\")|(?<=')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+(?<!')(?=')"
    r"|(?![\"'])\S*[^\s.,;:)\]}>\"'])"
)
# A run needs a digit, a capital inside or an issuer's prefix, and is not itself the name that a value is assigned to.
_RUN = (
    rf"(?<![\w+/\-])(?=[A-Za-z0-9_+/\-]{{12}})(?=[A-Za-z_+/\-]*+[0-9]|[A-Za-z][a-z_+/\-]*+[A-Z]|{_ISSUERS})"
    rf"(?![\w+/\-]{{0,200}}?{_ASSIGNED}[\"']?[^\s\"'])[A-Za-z0-9_+/\-]{{12,}}+={{0,2}}"
)
# A user's name before a password, in an address and on a command line.
_IN_ADDRESS = r"://[^\s:@/\"']*+:"
_ON_COMMAND = r"(?<![\w\-])(?:-u|--user)[ =][\"']?[^\s:@/\"']++:"
#: An assigned value is matched together with the name before it.
CANDIDATE = rf"{_ASSIGNED}[\"']?{_VALUE}|{_IN_ADDRESS}[^\s@/\"']++(?=@)|{_ON_COMMAND}{_VALUE}|{_RUN}"
_NAME = rf"^({_ASSIGNED}[\"']?|{_IN_ADDRESS}|{_ON_COMMAND})(?s:.)"
REPLACEMENT = "[SECRET]"
#: Characters of context judged before and after a candidate, or its whole name if that is longer.
BEFORE, AFTER = 40, 20
TREES, DEPTH = 25, 6
SECRET_FROM = 0.5

# Words that make up harmless identifiers.
DICTIONARY = (
    "about after all and any api app array base beta blue book box build bus call car card case chat city class client cloud code "
    "color config copy core count data date day demo dev doc down east edit end error event example file find first flag font form "
    "free from game get green group guide has hash head help high home host http image index info input item job key lap last left "
    "level light line link list live local log long low mail main map mark menu meta mode month name net new next node north note "
    "number object off old one open order out over page part path photo place plan point post prod race read red release report "
    "right road room root row run sample screen search season section server set shop show side site size sort south staging start "
    "state step stop store string style sub table tag task team temp test text the time title top track tree two type update user "
    "value version video view web week west white with word work world year zone"
)
_SECRET = (
    r"(?:pass(?:word|wd|phrase|code|wort)?|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer"
    r"|kennwort|mot de passe|contrase[ñÑ]a|clave|jeton)s?"
)
_HARMLESS = r"(?:sha-?\d*|md5|commit|checksum|digest|hash|uuid|guid|isbn|version|phone|tel|card|build|revision|etag|order|invoice|id|no|ref)"
# A word in closed brackets belongs to the value before it, unless a sign assigns the next one.
_GAP = r"(?:[^\w)]{0,6}|\W{0,3}[=:]\W{0,4})$"
SECRET_WORDS = rf"(?i){_SECRET}(?:[_.\-0-9][\w.\-]*)?(?:\W{{1,3}}is)?{_GAP}|{_IN_ADDRESS}$|{_ON_COMMAND}$"
HARMLESS_WORDS = rf"(?i){_HARMLESS}{_GAP}"
SECRET_AFTER, HARMLESS_AFTER = (rf"(?i)^\W{{0,4}}(?:\w+\W){{0,2}}{words}\b" for words in (_SECRET, _HARMLESS))
#: The last word before a candidate, which tells of that one and not of the candidate before.
_NEXT_NAME = r"[\w.\-]+[ \t:=#\"']{0,6}$"
ISSUED = rf"^({_ISSUERS})"
# Calls, dotted names and places to fill in, which stand where a value would.
EXPRESSION = r"^(\$\w*[({]|[{<%]|[A-Za-z_.]+[(\[]|[A-Za-z_]+(\.[A-Za-z_]+)+$)"
HARMLESS_PATHS = r"(?i)(^|[/_.\-])(tests?|examples?|docs?|samples?|fixtures?|vendor|locks?)([/_.\-]|$)"

_HEX, _DIGITS = "0123456789abcdef", "0123456789"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MIXED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_SMALL = "abcdefghijklmnopqrstuvwxyz"
_TYPED = _MIXED + "!@#$%&*?!@#$%&*?"

# Invented findings to start from: text before, prefix, alphabet, shortest and longest value, path, whether it is a secret.
EXAMPLES = [
    ('token = "', "", _HEX, 32, 64, "src/app", True),
    ("set auth_token: ", "", _MIXED, 20, 64, "conf/settings", True),
    ("password=", "", _HEX, 12, 24, "src/db", True),
    ("the password is ", "", _MIXED, 12, 24, "web/page", True),
    ('pwd: "', "", _MIXED, 12, 20, "conf/login", True),
    ("client_secret = '", "", _MIXED, 24, 48, "src/oauth", True),
    ("api_key=", "", _HEX, 24, 40, "web/page", True),
    ("Authorization: Bearer ", "", _MIXED, 30, 90, "logs/http", True),
    ("secret ", "", _CAPITALS, 16, 32, "wiki/setup", True),
    ("", "AKIA", _CAPITALS, 16, 16, "web/page", True),
    ("access to storage with ", "AKIA", _CAPITALS, 16, 16, "src/upload", True),
    ("clone with ", "ghp_", _MIXED, 36, 36, "wiki/setup", True),
    ("use ", "sk_live_", _MIXED, 24, 40, "src/pay", True),
    ("db_password=", "", _TYPED, 8, 16, "src/db", True),
    ('passwd: "', "", _TYPED, 8, 14, "web/page", True),
    ("my password is ", "", _TYPED, 8, 14, "wiki/setup", True),
    ("PASSWORD: ", "", _MIXED, 8, 12, "conf/login", True),
    ("login password=", "", _DIGITS, 7, 12, "web/page", True),
    ("Passwort: ", "", _MIXED, 8, 14, "web/page", True),
    ("curl -u admin:", "", _TYPED, 8, 16, "wiki/setup", True),
    ('db.password = "', "", _SMALL, 8, 16, "src/db", True),
    ("call us on ", "", _DIGITS, 12, 14, "web/page", False),
    ("paid with card ", "", _DIGITS, 15, 16, "web/page", False),
    ("and then of ", "", _DIGITS, 12, 20, "web/page", False),
    ("the number ", "", _DIGITS, 12, 20, "src/app", False),
    ("commit ", "", _HEX, 40, 40, "src/changes", False),
    ("see revision ", "", _HEX, 12, 40, "wiki/setup", False),
    ("sha256: ", "", _HEX, 64, 64, "vendor/lock", False),
    ("md5 ", "", _HEX, 32, 32, "web/downloads", False),
    ("built from ", "", _HEX, 40, 40, "docs/release", False),
    ("uuid=", "", _HEX, 32, 32, "src/app", False),
    ("order no. ", "", _CAPITALS, 12, 20, "web/shop", False),
    ("part ", "", _CAPITALS, 12, 16, "web/shop", False),
    ("open ", "release-notes-version-", _DIGITS, 2, 8, "web/page", False),
    ("open ", "images/home/photo_", _DIGITS, 3, 9, "web/page", False),
    ("token = ", "example-token-value-", _DIGITS, 1, 4, "docs/start", False),
    ('password = "', "test_user_password_", _DIGITS, 1, 3, "tests/login", False),
    ("the secret: ", "", _SMALL, 2, 12, "web/page", False),
    ("Token: ", "", _SMALL, 2, 14, "src/app", False),
    ("this password is ", "", _SMALL, 2, 12, "wiki/setup", False),
    ("max_tokens = ", "", _DIGITS, 1, 5, "src/app", False),
    ("token = ", "self.", _SMALL, 4, 12, "src/app", False),
    ("password = ", "read_password(", _SMALL, 1, 8, "src/db", False),
    ('secret: "', "your-secret-", _SMALL, 1, 4, "web/page", False),
    ('api_key: "', "${", _SMALL, 4, 12, "conf/settings", False),
    ("and the ", "", _SMALL[:20].upper(), 12, 18, "web/page", False),
    ("class ", "ListViewItem", _SMALL, 1, 8, "src/app", False),
]
# The same with the text after the value, which tells more than the text before or is beside the point.
FOLLOWED_EXAMPLES = [
    ("mysql://app:", "", _MIXED, 8, 20, "src/db", True, "@db.example.com"),
    ("", "", _HEX, 40, 40, "web/page", True, " (access token)"),
    ("", "", _HEX, 40, 40, "web/page", False, " (commit)"),
    ("use ", "", _MIXED, 20, 40, "wiki/setup", True, " as password"),
    ("use ", "", _MIXED, 20, 40, "wiki/setup", False, " as order id"),
    ("here ", "", _HEX, 32, 64, "src/app", True, " is the api key"),
    ("here ", "", _HEX, 32, 64, "src/app", False, " is the checksum"),
    ('token = "', "", _HEX, 40, 40, "src/app", True, '" # see commit'),
    ("commit ", "", _HEX, 40, 40, "src/changes", False, " adds a token"),
]


def example_findings(spark: SparkSession, per_example: int = 60) -> DataFrame:
    """Labelled findings invented from the examples: candidate, before, after, path, is_secret."""
    kinds = spark.createDataFrame(
        [(*example, "") for example in EXAMPLES] + FOLLOWED_EXAMPLES,
        "before string, prefix string, alphabet string, low int, high int, path string, is_secret boolean, after string",
    )
    rows = kinds.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(per_example))))
    length = F.col("low") + F.pmod(F.xxhash64("before", "prefix", "n"), F.col("high") - F.col("low") + 1)
    letter = lambda i: F.substring("alphabet", (F.pmod(F.xxhash64("before", "prefix", "n", i), F.length("alphabet")) + 1).cast("int"), F.lit(1))
    value = F.array_join(F.transform(F.sequence(F.lit(1), length.cast("int")), letter), "")
    return rows.select(F.concat("prefix", value).alias("candidate"), "before", "after", "path", "is_secret")


def _features(candidate: Column, before: Column, after: Column, path: Column) -> Column:
    """What the forest judges by, as an array of doubles."""
    length = F.length(candidate)
    share = lambda pattern: F.regexp_count(candidate, F.lit(pattern)) / length
    words = "|".join(sorted(DICTIONARY.split(), key=len, reverse=True))
    flag = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")
    return F.array(
        length.cast("double"),
        share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
        1 - F.length(F.regexp_replace(F.lower(candidate), words, "")) / length,
        share("[0-9]"),
        share("[A-Z]"),
        share("[g-zG-Z]"),
        flag(candidate, ISSUED),
        flag(path, HARMLESS_PATHS),
        flag(before, SECRET_WORDS),
        flag(before, HARMLESS_WORDS),
        flag(after, SECRET_AFTER),
        flag(after, HARMLESS_AFTER),
        flag(before, r"[=:]\s*[\"']?$"),
        flag(before, r"[\"']$"),
        share(r"[^A-Za-z0-9_+/\-]"),
        share("[^\\x00-\\x7F]"),
        flag(candidate, EXPRESSION),
    )


def train(labelled: DataFrame, seed: int = 5) -> RandomForestClassificationModel:
    """A forest from labelled findings (candidate, before, path, is_secret, and after if there is such a column)."""
    after = F.col("after") if "after" in labelled.columns else F.lit("")
    rows = labelled.select(
        array_to_vector(_features(F.col("candidate"), F.col("before"), after, F.col("path"))).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird").fit(rows)


def _vote(lines: Iterator[str], features: Column) -> Column:
    """One tree of a model's description as a CASE expression."""
    words = next(lines).split()
    if words[0] == "Predict:":
        return F.lit(float(words[1]))
    low, limit = _vote(lines, features), float(words[4].rstrip(")"))
    next(lines)  # the Else line repeats the condition
    return F.when(features[int(words[2])] <= limit, low).otherwise(_vote(lines, features))


def _score(model: RandomForestClassificationModel, features: Column) -> Column:
    """Share of the trees that vote for a secret."""
    trees = model.toDebugString.split("\n  Tree ")[1:]
    votes = [_vote(iter(tree.splitlines()[1:]), features) for tree in trees]
    return reduce(Column.__add__, votes) / len(votes)


def _with_findings(docs: DataFrame, model: RandomForestClassificationModel, path: str | None) -> DataFrame:
    """``docs`` with __between (text around the candidates) and __found (candidate, before, score of each)."""
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("__matches", F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)))
    split = split.withColumn("__between", F.when(F.size("__matches") > 0, F.split(text, CANDIDATE, -1)))
    split = split.withColumn("__names", F.transform("__matches", lambda m: F.regexp_extract(m, _NAME, 1)))
    number = F.size("__matches")
    after = F.transform(
        F.slice("__between", 2, number),
        lambda t, i: F.when(i + 1 < number, F.regexp_replace(F.left(t, F.lit(2 * AFTER)), _NEXT_NAME, "")).otherwise(t),
    )
    pairs = F.transform(
        F.arrays_zip(
            F.col("__matches").alias("match"),
            F.col("__names").alias("name"),
            F.slice("__between", 1, number).alias("before"),
            after.alias("after"),
        ),
        lambda p: F.struct(
            F.substr(p["match"], F.length(p["name"]) + 1).alias("candidate"),
            F.concat(p["before"], p["name"]).alias("before"),
            F.greatest(F.length(p["name"]), F.lit(BEFORE)).alias("seen"),
            F.left(p["after"], F.lit(AFTER)).alias("after"),
        ),
    )
    judged = F.transform(
        pairs,
        lambda p: F.struct(
            p["candidate"].alias("candidate"),
            p["before"].alias("before"),
            _features(p["candidate"], F.right(p["before"], p["seen"]), p["after"], where).alias("features"),
        ),
    )
    scored = F.transform(judged, lambda p: F.struct(p["candidate"], p["before"], _score(model, p["features"]).alias("score")))
    return split.withColumn("__found", F.when(F.col("__between").isNotNull(), scored))


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, path: str | None = None) -> DataFrame:
    """One row per candidate: doc_id, nth (its number in the text, from 1), length, sha256, score, is_secret.

    The value itself is not repeated, only its hash. ``path`` names a column
    that tells where a document comes from. Null and empty texts have no rows.
    """
    found = _with_findings(docs.select("doc_id", "text", *([path] if path else [])), model, path)
    # Without "outer", Spark would filter by the whole expression first and search each text many times.
    rows = found.select("doc_id", F.posexplode_outer("__found").alias("nth", "f")).where(F.col("f").isNotNull())
    return rows.select(
        "doc_id",
        (F.col("nth") + 1).alias("nth"),
        F.length("f.candidate").alias("length"),
        F.sha2("f.candidate", 256).alias("sha256"),
        "f.score",
        (F.col("f.score") >= SECRET_FROM).alias("is_secret"),
    )


def redact_secrets(docs: DataFrame, model: RandomForestClassificationModel, path: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REPLACEMENT``; all else, nulls included, stays as it is.

    n_chars, if there is such a column, is the length of the new text.
    """
    found = _with_findings(docs, model, path)
    kept = lambda f: F.concat(f["before"], F.when(f["score"] >= SECRET_FROM, REPLACEMENT).otherwise(f["candidate"]))
    clean = F.concat(F.array_join(F.transform("__found", kept), ""), F.element_at("__between", -1))
    leaks = F.exists("__found", lambda f: f["score"] >= SECRET_FROM)
    changed = found.withColumn("text", F.when(leaks, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(leaks, length).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def run_find_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Judge every credential-like string in all documents."""
    return find_secrets(spark.read.parquet(f"{source}/documents.parquet"), train(example_findings(spark)), "source")
