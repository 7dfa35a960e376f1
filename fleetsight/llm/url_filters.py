"""Allow or block URLs using an explicit list and association rules mined from labels."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from fleetsight.llm.columns import unique_column_name
from fleetsight.operators.frames import union_by_name
from fleetsight.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, spam and tracking sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_VERDICT_ITEM_PREFIX = "verdict="
_MAX_BROADCAST_BYTES = 16 << 20
_NUM_SALTS = 32


def filter_urls(
    pages: DataFrame, url_list: DataFrame, mined_rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add a `verdict` for each row's `url`, along with the matching rules.

    `url_list` has `host`, `path` and `verdict`. An entry matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest match wins and is reported in `rule`. If no
    entry matches, the highest-confidence rule from `mine_url_rules` whose tokens are all in the URL
    applies, falling back to `default`. Also adds `host`, `path`, `mined_tokens` and
    `mined_confidence`.

    A URL that is null or has no `://` gets an empty host and path and the default verdict. Ties
    between rules resolve to block. Entries containing nulls are ignored. Duplicate rows are
    preserved. Input columns pass through unless overwritten by an output column of the same name.
    URLs of any length are processed in full. Empty input returns an empty DataFrame.
    """
    urls = stage(pages.select("url").filter(col("url").isNotNull()).distinct())
    best_rule = F.max(struct("confidence", "support", "verdict", "tokens"))
    tokenized = urls.withColumn("url_tokens", url_tokens())
    mined_matches = (
        _match_rules(tokenized, mined_rules)
        .groupBy("url")
        .agg(best_rule.alias("mined"))
    )
    matches = mined_matches.join(_match_listed_urls(urls, url_list), "url", "full")
    join_key, match_col = (
        unique_column_name(pages, name) for name in ("url", "findings")
    )
    matches = stage(
        matches.select("url", struct("listed", "mined")).toDF(join_key, match_col)
    )
    list_entry = col(match_col)["listed"]
    mined_rule = col(match_col)["mined"]
    output_columns = {
        "host": url_host(),
        "path": _url_path(),
        "rule": list_entry["rule"],
        "verdict": coalesce(list_entry["verdict"], mined_rule["verdict"], lit(default)),
        "mined_tokens": mined_rule["tokens"],
        "mined_confidence": mined_rule["confidence"],
    }
    joined = pages.join(matches, col("url") == col(join_key), "left")
    return joined.withColumns(output_columns).drop(join_key, match_col)


def generate_seed_labels(
    pages: DataFrame, url_list: DataFrame, abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate a `verdict` per distinct `url`, for rule mining when no manual labels exist.

    `url_list` takes precedence. Other URLs are blocked only if the host has one of `abuse_words`.
    """
    urls = stage(pages.select("url").distinct())
    is_abusive = exists(
        _extract_words(url_host()), lambda word: word.isin(*abuse_words)
    )
    verdict = coalesce("listed.verdict", when(is_abusive, BLOCK).otherwise(ALLOW))
    return urls.join(_match_listed_urls(urls, url_list), "url", "left").select(
        "url", verdict.alias("verdict")
    )


def mine_url_rules(
    labels: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 3,
    min_confidence: float = 0.95,
    max_rule_tokens: int = 3,
    max_fitted_tokens: int = 12,
) -> DataFrame:
    """Mine association rules of the form `tokens` => `verdict` from rows of `url` and `verdict`.

    A rule's `support` must reach both `min_urls` distinct labelled URLs and the fraction
    `min_support`, and its `confidence` must reach `min_confidence`. Rules that only add tokens to
    another rule are pruned. Rows containing nulls are ignored, and duplicates count once.

    FP-growth enumerates every subset of a frequent URL's tokens, so it only runs on URLs with at
    most `max_fitted_tokens` frequent tokens. Rules for longer URLs are mined level-wise, one token
    at a time. Both sets of rules are evaluated on all URLs, so this threshold does not affect the
    result.
    """
    examples = stage(
        labels.select("url", col("verdict").alias("label")).dropna().distinct()
    )
    min_count = max(min_urls, min_support * examples.count())
    occurrences = examples.select("*", explode(url_tokens()).alias("token"))
    frequent_tokens = stage(
        occurrences.groupBy("token").count().filter(col("count") >= min_count)
    )
    baskets = stage(
        occurrences.join(frequent_tokens, "token", "left_semi")
        .groupBy("url", "label")
        .agg(sort_array(collect_list("token")).alias("url_tokens"))
        .drop("url")
    )
    basket_counts = stage(
        baskets.groupBy("url_tokens", "label").agg(count("*").alias("urls"))
    )
    filter_supported = partial(
        _filter_by_support, basket_counts, frequent_tokens, min_count
    )
    is_long = size("url_tokens") > max_fitted_tokens
    is_confident = col("confidence") >= min_confidence

    fp_growth_rules = _mine_fp_growth_rules(
        baskets.filter(~is_long), min_count, min_confidence
    )
    rules = union_by_name(
        [
            filter_supported(fp_growth_rules.filter(size("tokens") <= max_rule_tokens)),
            *_mine_levelwise_rules(
                basket_counts.filter(is_long),
                filter_supported,
                is_confident,
                max_rule_tokens,
            ),
        ]
    )
    return stage(_prune_redundant_rules(rules.filter(is_confident).distinct()))


def url_host() -> Column:
    """Extract the host of `url`: from the first `://` to a `/`, `?` or `#`, ASCII-lowercased."""
    return _lower_ascii(_url_part(1))


def url_tokens() -> Column:
    """Return the distinct lowercase words of `url`, prefixed by URL part. Numbers are excluded."""
    parts = {"host": url_host(), "path": _url_path(), "query": _url_part(3)}

    def tokenize_part(name: str) -> Column:
        return transform(
            _extract_words(parts[name]), lambda word: concat(lit(f"{name}:"), word)
        )

    return array_distinct(concat(*map(tokenize_part, parts)))


def _mine_fp_growth_rules(
    baskets: DataFrame, needed: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth on `baskets` and return the `tokens` and `verdict` of each rule."""
    items = array_append("url_tokens", concat(lit(_VERDICT_ITEM_PREFIX), "label"))
    # Subtract 0.5 so that rounding cannot raise the minimum support count.
    min_support = min((needed - 0.5) / max(baskets.count(), 1), 1.0)
    fp_growth = FPGrowth(minSupport=min_support, minConfidence=min_confidence)
    rules = fp_growth.fit(baskets.select(items.alias("items"))).associationRules
    consequent = col("consequent")[0]
    return rules.filter(consequent.startswith(_VERDICT_ITEM_PREFIX)).select(
        sort_array("antecedent").alias("tokens"),
        substr(consequent, lit(len(_VERDICT_ITEM_PREFIX) + 1)).alias("verdict"),
    )


def _mine_levelwise_rules(
    baskets: DataFrame,
    filter_supported: Callable[[DataFrame], DataFrame],
    is_confident: Column,
    max_tokens: int,
) -> Iterator[DataFrame]:
    """Yield frequent rules that agree with at least one basket, in order of antecedent size.

    Rules that already meet the confidence threshold are not extended.
    """
    prefixes = baskets.withColumn("tokens", array().cast("array<string>"))
    for _ in range(max_tokens):
        if prefixes.isEmpty():
            return
        rules = filter_supported(
            prefixes.select("tokens", "label", explode("url_tokens").alias("token"))
            .filter(forall("tokens", lambda prefix_token: prefix_token < col("token")))
            .select(array_append("tokens", col("token")), "label")
            .toDF("tokens", "verdict")
            .distinct()
        )
        yield rules
        prefixes = _match_rules(baskets, rules.filter(~is_confident)).filter(
            col("label") == col("verdict")
        )


def _filter_by_support(
    baskets: DataFrame, token_counts: DataFrame, needed: float, candidates: DataFrame
) -> DataFrame:
    """Keep rules supported by at least `needed` URLs; add rarest token, support and confidence."""
    indexed_rules = stage(
        candidates.withColumn("token", explode("tokens"))
        .join(token_counts, "token")
        .groupBy("tokens", "verdict")
        .agg(F.min(struct("count", "token"))["token"].alias("rarest_token"))
    )
    support = F.sum(when(col("label") == col("verdict"), col("urls")))
    return stage(
        _match_rules(baskets, indexed_rules)
        .groupBy(indexed_rules.columns)
        .agg(support.alias("support"), (support / F.sum("urls")).alias("confidence"))
        .filter(col("support") >= needed)
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are all in its `url_tokens`, on `rarest_token`.

    The join key can be heavily skewed because most URLs may share a token. The rules are broadcast
    if their measured size is small. Otherwise the join is salted: each token's URLs are spread over
    several tasks, and its rules are replicated to each of them.
    """
    probes = urls.withColumn("rarest_token", explode("url_tokens"))
    size_bytes = rules.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= _MAX_BROADCAST_BYTES:
        joined = probes.join(broadcast(rules), "rarest_token")
    else:
        salted_probes = probes.withColumn(
            "salt", pmod(F.hash(*urls.columns), _NUM_SALTS)
        )
        salted_rules = rules.withColumn("salt", explode(lit(list(range(_NUM_SALTS)))))
        joined = salted_probes.join(
            salted_rules.hint("merge"), ["rarest_token", "salt"]
        ).drop("salt")
    return joined.filter(size(array_except("tokens", "url_tokens")) == 0)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a proper subset of its tokens forms another rule with the same verdict."""

    def select_subset(mask: Column) -> Column:
        return F.filter("tokens", lambda _, index: bit_get(mask, index) == 1)

    masks = sequence(lit(0), F.pow(2, size("tokens")).cast("int") - 2)
    redundant = rules.withColumn(
        "shorter", explode(transform(masks, select_subset))
    ).join(
        rules.withColumnRenamed("tokens", "shorter"),
        ["shorter", "verdict"],
        "left_semi",
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def _match_listed_urls(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return each matched URL with its longest matching list entry in the `listed` struct."""
    entries = url_list.select(
        _lower_ascii(col("host")).alias("domain"),
        col("path").alias("prefix"),
        "verdict",
    ).dropna()
    max_depth = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    rule = concat("domain", "prefix")
    return (
        urls.select("url", url_host().alias("host"), _url_path().alias("path"))
        .withColumn("domain", explode(array_distinct(domains)))
        .join(entries, "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("url")
        .agg(
            F.max(
                struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
            ).alias("listed")
        )
    )


def _url_part(number: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, number)


def _url_path() -> Column:
    return _url_part(2)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
