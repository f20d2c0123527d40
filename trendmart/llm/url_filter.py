"""URL filtering with allow/block rules, falling back to a model trained on labelled URLs when no rule matches."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    startswith,
    substring_index,
    transform,
    when,
)

from trendmart.llm.tables import ascii_lower, pack_row, unpack_row
from trendmart.operators.joins import lookup_join
from trendmart.operators.ranking import first_per_group
from trendmart.sources.scratch import materialize, new_scratch_path

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression on hashed character n-grams, or a ``constant`` score if trained on fewer than two classes."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that a ``host`` and ``path`` should be blocked."""
        if self.regression is None:
            return urls.withColumn("block_score", lit(self.constant))
        scored = self.regression.transform(
            _with_features(urls, self.regression.numFeatures)
        )
        return scored.select(
            *urls.columns, vector_to_array(col("probability"))[1].alias("block_score")
        )


def train_url_model(
    labelled: DataFrame, num_features: int = 2**14, reg_param: float = 0.0001
) -> UrlModel:
    """Train on ``url`` and ``verdict`` pairs, hashing n-grams into ``num_features`` buckets.

    Rows with a null url or a verdict other than allow or block are ignored, and the rest are deduplicated. With no
    training rows the model allows everything; with a single class it always predicts that class.
    """
    url = col("url")
    valid_rows = labelled.filter(url.isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    label = (col("verdict") == BLOCK).cast("double")
    examples = materialize(
        valid_rows.select(url_host(url), url_path(url), label)
        .toDF("host", "path", "label")
        .distinct()
    )
    block_rate = examples.agg(avg("label")).first()[0] or 0.0
    if block_rate in (0, 1):
        return UrlModel(None, block_rate)
    estimator = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4)
    # Save and reload: a newly fitted model's training summary references the session, which can break task serialization.
    model_path = new_scratch_path(labelled.sparkSession, "url-model")
    estimator.fit(_with_features(examples, num_features)).save(model_path)
    return UrlModel(LogisticRegressionModel.load(model_path))


def classify_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``rules`` follows ``RULE_SCHEMA`` and may be of any size. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to block. If no
    rule matches, ``rule`` is null and the URL is blocked when its score is at least 0.5.

    A null or malformed url gets an empty host and path and is classified by the model. A rule with a null path matches
    every path; a rule without a host or a valid verdict is ignored. Duplicate rows are preserved, and input columns
    with the same name as an output column are overwritten.
    """
    urls = pack_row(pages, host=url_host(col("url")), path=url_path(col("url")))
    matched_rules = materialize(
        _resolve_matching_rules(urls.select("host", "path").distinct(), rules)
    )
    scored = model.score(lookup_join(urls, matched_rules, "host", "path", how="left"))
    model_verdict = when(col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return unpack_row(
        scored,
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", model_verdict),
        block_score=col("block_score"),
    )


def _resolve_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched ``host`` and ``path``, joining on host suffixes."""
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    columns = (
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rules = materialize(valid_rules.select(*columns).distinct())
    max_labels = rules.agg(F.max(F.size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    matches = lookup_join(
        urls.withColumn("domain", explode(array_distinct(domains))), rules, "domain"
    )
    matches = matches.filter(startswith("path", "prefix")).withColumn(
        "rule", concat("domain", "prefix")
    )
    precedence = [length("rule").desc(), length("domain").desc(), desc("verdict")]
    return first_per_group(matches, ["host", "path"], precedence).select(
        "host", "path", "rule", "verdict"
    )


def _with_features(urls: DataFrame, num_features: int) -> DataFrame:
    with_ngrams = urls.withColumn(
        "grams", concat(_char_ngrams("host"), _char_ngrams("path"))
    )
    return HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    ).transform(with_ngrams)


def _char_ngrams(column_name: str) -> Column:
    """Return the overlapping character n-grams of a URL component, each prefixed with the column name."""
    text = concat(lit("^"), lower(column_name), lit("$"))
    ngrams = concat(
        *(
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)
            for size in _NGRAM_SIZES
        )
    )
    return transform(ngrams, lambda ngram: concat(lit(f"{column_name} "), ngram))
