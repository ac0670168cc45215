"""Find credentials in texts: a wide pattern proposes strings, a random forest removes false positives.

The forest judges length, changes between kinds of characters, how much of the
string common words cover, where it lies (inside a path, in a test or example
file) and the words around it. It learns from labelled findings: those of the
caller, or the templates below.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.util import bounded_broadcast
from ..session import cut_lineage

_NAME = r"(?i:passw|(?<![a-z])pass(?![a-z])|pwd|passphrase|secret|token|api.?key|access.?key|private.?key|credential)[\w.-]{0,12}[\"']?"
_ASSIGNS = r"[ \t]{0,40}[=:]{1,2}[ \t]{0,2}"
#: What an unquoted value is made of; punctuation only if more of the value follows.
_MORE = r"(?:[^\s\"'&]|&(?!\w{1,40}=))"
_PART = rf"(?:[^\s\"'&,;.)\]}}]|&(?!\w{{1,40}}=)|[,;.)\]}}]++(?={_MORE}))"
#: Any value assigned to such a name: all between quotes, or up to white space, the next parameter of a URL or closing punctuation.
ASSIGNED = (
    rf"(?<=[=:][ \t]{{0,2}}[\"']?)(?<={_NAME}{_ASSIGNS}[\"']?)"
    rf"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|(?<![\"'])(?![&=:]){_PART}++)")
#: The password of a login in a URL, between the user's name and the host.
LOGIN = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@\"']++(?=@)"
#: Or twelve and more characters that keys are written in, with a digit among them. Possessive, so linear in the text.
CANDIDATE = ASSIGNED + "|" + LOGIN + r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+={0,2}"
BEFORE, AFTER = 48, 24

#: Parts of ordinary identifiers, names and placeholders.
COMMON_WORDS = (
    "account address admin amount application archive backup build button cache change channel class client column "
    "config content context control count create current data date default delete detail device document domain "
    "download dummy element email error event example feature field file filter folder format function group handler "
    "header history image index input insert item label layout level library line link list local main manager member "
    "message method model module month name number object option order output page param parent password path photo "
    "placeholder point post process product profile project public query record release report request response "
    "result sample schema screen search secret section select server service session setting setup size snapshot "
    "source start state status string style system table target task template test text thumb time title token type "
    "update upload user value version video view window your"
).split()
SECRET_WORDS = r"(?i)(passw|(?<![a-z])pass(?![a-z])|pwd|secret|token|api.?key|access.?key|credential|private|auth|bearer)"
OTHER_WORDS = r"(?i)(commit|revision|sha-?\d|md5|checksum|digest|integrity|etag|uuid|guid|request|trace|build|version|order|phone|card|invoice|isbn|img|file|example|sample)"
PROVIDERS = r"^(AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk_live_|rk_live_|sk-|AIza|SG\.|npm_|pypi-)"
EXAMPLE_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/)"

#: Labelled findings to start with: text before, kind of string, text after, path, whether it is a secret. All made up.
FINDINGS = (
    ("password=", "hex", " ", "", 1), ("passwd: ", "mixed", "\n", "conf/app.yml", 1), ('token = "', "hex", '"', "", 1),
    ("token=", "mixed", "&", "", 1), ('api_key = "', "mixed", '"', "src/client", 1), ("Authorization: Bearer ", "mixed", "\n", "", 1),
    ("secret: ", "base64", "\n", "", 1), ("aws_access_key_id = ", "aws", "\n", "", 1), ("the key is ", "aws", " and", "", 1),
    (" ", "aws", " ", "", 1), ("export GH=", "github", "\n", "", 1), ("use ", "github", " for", "", 1), ("private_key=", "base64", "", "", 1),
    ("commit ", "hex", "\n", "", 0), ("revision ", "hex", " of", "", 0), ("sha256:", "hex", "\n", "", 0), ("checksum = ", "hex", "", "", 0),
    ("md5 ", "hex", "  file", "", 0), ("request id ", "uuid", " failed", "", 0), ("uuid: ", "uuid", "\n", "", 0), (" ", "uuid", " ", "", 0),
    ("card ", "digits", " ", "", 0), (" ", "digits", " ", "", 0), ("phone ", "digits", ",", "", 0), ("order ", "digits", ".", "", 0),
    ("open ", "path", " ", "", 0), ("https:/", "path", " ", "", 0), ("call ", "name", "()", "src/app", 0), (" ", "name", " ", "", 0),
    ("password=", "placeholder", "\n", "docs/setup", 0), ('token = "', "placeholder", '"', "", 0), ("api_key: ", "placeholder", "", "", 0),
    ('password = "', "name", '"', "tests/login", 0), ("integrity sha512-", "base64", '"', "package-lock", 0), ("etag ", "mixed", "\n", "", 0),
    ("password=", "short", " ", "", 1), ("password: ", "short", "\n", "conf/app.yml", 1), ('pwd = "', "short", '"', "", 1),
    ("password=", "marked", "\n", "", 1), ("passwd: ", "marked", " ", "", 1), ('secret = "', "marked", '"', "", 1),
    ("password=", "letters", " ", "", 1), ('"password": "', "letters", '"', "", 1), ("the password: ", "letters", " ", "", 0),
    ("password: ", "word", " ", "", 0), ("token = ", "word", "\n", "", 0), ("password=", "word", " ", "", 0),
    ("password=", "reference", "\n", "", 0), ('secret: "', "reference", '"', "", 0), ("password: ", "stars", "\n", "", 0), ("token=", "stars", " ", "", 0),
    ("postgres://app:", "short", "@db/", "", 1), ("https://me:", "mixed", "@host/", "", 1), ("mysql://root:", "letters", "@db:", "", 1),
    ("https://shop.example/?password=", "short", "&user=", "", 1), ("http://host/order?secret=", "letters", "&id=", "", 1),
    ("http://localhost:", "port", " ", "", 0), ("https://shop.example:", "port", "\n", "", 0),
    ("see http://10.0.0.7:", "port", "?page=2", "", 0), ("grpc://api.internal:", "port", '"', "conf/app.yml", 0),
    ("amqp://app:", "marked", "@queue", "", 1), ("postgres://app:", "reference", "@db/", "", 0), ("redis://app:", "stars", "@cache", "", 0),
)


def example_findings(spark: SparkSession, each: int = 60) -> DataFrame:
    """``each`` findings for every template of FINDINGS, with strings drawn from hashes of row numbers."""
    hexes = F.sha2(F.concat_ws("-", "n", "before", "kind"), 256)
    base64 = F.base64(F.unhex(hexes))
    letters = F.regexp_replace(base64, "[+/=]", "x")
    word = lambda k: F.element_at(F.array(*map(F.lit, COMMON_WORDS)), F.pmod(F.hash("n", F.lit(k), "before"), F.lit(len(COMMON_WORDS))).cast("int") + 1)
    length = F.element_at(F.array(*map(F.lit, (16, 18, 24, 32, 40, 64))), F.pmod("n", F.lit(6)).cast("int") + 1)
    name = F.substring(F.translate(hexes, "0123456789", "ghiklmnoprs"), F.lit(1), 5 + F.pmod("n", F.lit(6)).cast("int"))
    mark = F.element_at(F.array(*map(F.lit, "!?#$%@*")), F.pmod("n", F.lit(7)).cast("int") + 1)
    kinds = {
        "hex": F.substring(hexes, F.lit(1), length), "mixed": F.substring(letters, F.lit(1), F.least(length, F.lit(40))), "base64": base64,
        "aws": F.concat(F.lit("AKIA"), F.substring(F.upper(letters), 1, 16)), "github": F.concat(F.lit("ghp_"), F.substring(letters, 1, 36)),
        "uuid": F.regexp_replace(F.substring(hexes, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
        "digits": F.substring(F.translate(hexes, "abcdef", "123456"), F.lit(1), 12 + F.pmod("n", F.lit(6)).cast("int")),
        "path": F.concat_ws("/", F.lit(""), word(1), word(2), F.concat(word(3), F.col("n").cast("string"))),
        "port": F.concat_ws("/", (F.col("n") * 997 % 60000 + 80).cast("string"), word(1), F.when(F.col("n") % 2 > 0, word(2))),
        "name": F.concat(word(1), F.initcap(word(2)), F.initcap(word(3)), F.col("n").cast("string")),
        "placeholder": F.concat_ws("_", F.lit("your"), word(1), word(2), F.lit("1234")),
        "short": F.concat(F.initcap(name), (F.col("n") * 37 + 10).cast("string"), F.when(F.col("n") % 3 > 0, mark).otherwise("")),
        "marked": F.concat(F.substring(letters, 1, 2), mark, F.substring(letters, 3, 3), F.lit("-"), F.substring(letters, 6, 3), mark, F.col("n").cast("string")),
        "letters": name, "word": word(1), "reference": F.concat(F.lit("${"), F.upper(word(1)), F.lit("_"), F.upper(word(2)), F.lit("}")),
        "stars": F.repeat(F.element_at(F.array(F.lit("*"), F.lit("x"), F.lit(".")), F.pmod("n", F.lit(3)).cast("int") + 1), 4 + F.pmod("n", F.lit(9)).cast("int")),
    }
    string = F.coalesce(*(F.when(F.col("kind") == k, v) for k, v in kinds.items()))
    templates = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("before", "kind", "after", "path", "label"), row, strict=True))) for row in FINDINGS))
    return spark.range(each).withColumnRenamed("id", "n").select("n", F.inline(templates)).select(
        "before", string.alias("string"), "after", "path", F.col("label").cast("double").alias("label"))


def _features() -> dict[str, Column]:
    s, before, after = F.col("string"), F.col("before"), F.col("after")
    size = F.greatest(F.length(s), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace(s, pattern, "")) / size
    return {
        "length": F.length(s),
        "transitions": F.length(F.regexp_replace(s, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / size,
        "digits": share("[^0-9]"), "capitals": share("[^A-Z]"), "not_hex": share("[0-9a-f]"), "marks": share("[A-Za-z0-9]"),
        "common_words": 1 - share(f"(?i){'|'.join(sorted(COMMON_WORDS, key=len, reverse=True))}"),
        "provider": s.rlike(PROVIDERS), "uuid": s.rlike("^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$"),
        "in_path": s.rlike("/.*/") | before.rlike(r"[/.]$"), "example_path": F.coalesce("path", F.lit("")).rlike(EXAMPLE_PATHS),
        "spaced": before.rlike(r":\s+$"), "reference": s.rlike(r"^[$%<{]+.*[}>%]$"), "repeated": s.rlike(r"^(.)\1*$"),
        "port": before.rlike(r"://[^\s/@]*:$") & s.rlike(r"^[0-9]{2,5}(/|$)") & ~after.startswith("@"),
        "login": before.rlike(r"://[^\s:/@]*:$") & after.startswith("@"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"), "quoted": before.rlike("[\"']$") & after.rlike("^[\"']"),
        "secret_word": before.rlike(SECRET_WORDS + r"[^\s]*\s*\S{0,2}\s*\S{0,2}$"), "other_word": before.rlike(OTHER_WORDS + r"\S*\s*\S{0,2}\s*\S?$"),
    }


def _with_features(findings: DataFrame) -> DataFrame:
    return findings.withColumns({f"x_{k}": v.cast("double") for k, v in _features().items()})


def train_filter(findings: DataFrame, trees: int = 24, depth: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings (before, string, after, path, label), which must fit into one task."""
    assembler = VectorAssembler(inputCols=[f"x_{k}" for k in _features()], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=1)
    rows = assembler.transform(_with_features(findings)).select("features", "label").coalesce(1)
    return PipelineModel([assembler, forest.fit(rows)])


def find_secrets(docs: DataFrame, model: PipelineModel | None = None, threshold: float = 0.5) -> DataFrame:
    """Every string of ``docs`` (doc_id, text, and optionally source as its path) that the wide pattern proposes.

    Returns doc_id, text_hash, nth (the string's number in the text, from 0), gap
    (characters between the string before and this one), string, score (the forest's
    probability) and is_secret. Null and empty texts have none; rows that repeat an id and its
    text repeat its findings.
    """
    model = model or train_filter(example_findings(docs.sparkSession))
    path = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    pieces = F.split("text", CANDIDATE, -1)
    found = docs.select("doc_id", path.alias("path"), F.xxhash64("text").alias("text_hash"), "text").filter(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "path", "text_hash", pieces.alias("pieces"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("strings"))
    around = F.transform("strings", lambda s, i: F.struct(
        s.alias("string"), F.right(F.element_at("pieces", i + 1), F.lit(BEFORE)).alias("before"),
        F.left(F.element_at("pieces", i + 2), F.lit(AFTER)).alias("after"), F.length(F.element_at("pieces", i + 1)).alias("gap")))
    found = found.select("doc_id", "path", "text_hash", around.alias("around")).select("doc_id", "path", "text_hash", F.posexplode("around").alias("nth", "at"))
    found = found.select("doc_id", "path", "text_hash", "nth", "at.*")
    scored = model.transform(_with_features(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "text_hash", "nth", "gap", "string", "score", (F.col("score") >= threshold).alias("is_secret"))


def with_starts(findings: DataFrame) -> DataFrame:
    """Replace the gap before each string by the place where it starts in its text."""
    text = Window.partitionBy("doc_id", "text_hash").orderBy("nth").rangeBetween(Window.unboundedPreceding, 0)
    distinct = findings.dropDuplicates(["doc_id", "text_hash", "nth"])
    start = F.sum(F.col("gap") + F.length("string")).over(text) - F.length("string")
    return distinct.withColumn("start", start.cast("long")).drop("gap")


def redact_secrets(docs: DataFrame, model: PipelineModel | None = None, mask: str = "<secret>") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mask``; all other rows, columns and characters stay."""
    found = find_secrets(docs, model).groupBy("doc_id", "text_hash", "nth").agg(F.max("is_secret").alias("is_secret"))
    texts = found.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("nth", "is_secret"))).getField("is_secret").alias("__secret"), F.max("is_secret").alias("any"))
    texts = cut_lineage(texts.filter("any").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "__secret"))
    joined = docs.join(bounded_broadcast(texts), (F.xxhash64(docs["text"]) == F.col("__hash")) & docs["doc_id"].eqNullSafe(F.col("__id")), "left")
    joined = joined.withColumn("__pieces", F.when(F.col("__secret").isNotNull(), F.split("text", CANDIDATE, -1))).withColumn(
        "__strings", F.when(F.col("__secret").isNotNull(), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))))
    masked = F.transform("__strings", lambda s, i: F.concat(
        F.element_at("__pieces", i + 1), F.when(F.element_at("__secret", i + 1), F.lit(mask)).otherwise(s)))
    text = F.concat(F.array_join(masked, ""), F.element_at("__pieces", -1))
    return joined.withColumn("text", F.coalesce(text, "text")).select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proposed strings of the whole documents table with the forest's verdicts."""
    return with_starts(find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")))
