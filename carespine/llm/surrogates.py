"""Pseudonymize PII with consistent surrogates, using only DataFrame functions.

Each distinct entity in the corpus maps to one surrogate, both within and across texts. A candidate
that collides with a real value in the corpus or with another entity's surrogate is rejected, and
the entity is retried. Given names are the exception: they are mapped one-to-one within their script
and gender.

Texts without entities pass through without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.llm.entities import (
    GIVEN_NAMES,
    GivenNames,
    normalize_mention,
    may_contain_entities,
    mention_pattern,
    person_names,
)
from carespine.llm.frames import pack_rows, unpack_rows
from carespine.llm.surrogate_values import (
    build_given_name_mapping,
    apply_mention_format,
    with_surrogate_candidates,
)
from carespine.operators.joins import salted_join
from carespine.runtime.scratch import materialize

# Candidates generated per entity in each retry round, after its first candidate is rejected.
MAX_RETRIES = 16

_ENTITY_KEYS = ["kind", "value"]


def replace_entities(
    docs: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    with_count: bool = False,
) -> DataFrame:
    """Replace PII in `text` with surrogates, preserving all rows and columns of `docs`.

    Detects email addresses, phone, card, IBAN and social security numbers, IP addresses,
    credentials, private keys and person names. A name introduced by a title, a phrase such as
    "my name is" or one of `given_names` is replaced throughout that text. Surrogates are
    deterministic for a given `key` and corpus. Keep both the key and the query plans secret, as
    the plans contain a value derived from the key.

    If present, `n_chars` is recomputed where the text changes. `with_count` adds the number of
    mentions as `n_replaced`, overwriting any column of that name. Null, empty and PII-free texts
    are unchanged. Duplicate rows are preserved and produce identical output.
    """
    name_mapping = build_given_name_mapping(given_names, key)
    rows = pack_rows(docs, text=F.col("text"))
    may_have_pii = may_contain_entities(F.col("text"), given_names)
    detected = rows.filter(may_have_pii).withColumn(
        "names", person_names(F.col("text"), given_names)
    )
    detected = detected.select(
        "row",
        "names",
        F.regexp_extract_all("text", mention_pattern(F.col("names")), 0).alias(
            "mentions"
        ),
        F.monotonically_increasing_id().alias("serial"),
    )
    detected = materialize(detected, "private")

    mentions = detected.select(
        "serial", "names", F.posexplode("mentions").alias("place", "mention")
    )
    entity = normalize_mention(F.col("mention"), F.col("names"), given_names).alias(
        "entity"
    )
    mentions = mentions.select("serial", "place", "mention", entity)
    mentions = materialize(
        mentions.select("serial", "place", "mention", "entity.*"), "mentions"
    )

    surrogates = assign_surrogates(
        mentions.filter("kind <> 'given_name'").select(*_ENTITY_KEYS), key
    )
    name_lookup = docs.sparkSession.range(1).select(
        F.explode(F.lit([list(pair) for pair in name_mapping]))
    )
    name_lookup = name_lookup.select(
        F.lit("given_name"), F.col("col")[0], F.col("col")[1]
    )
    formatted = apply_mention_format(
        F.col("mention"), F.col("kind"), F.col("surrogate")
    ).alias("styled")
    replacements = salted_join(
        mentions, surrogates.union(name_lookup), _ENTITY_KEYS
    ).groupBy("serial")
    replacements = replacements.agg(
        F.sort_array(F.collect_list(F.struct("place", formatted)))["styled"].alias(
            "replacements"
        )
    )

    segments = F.split(F.col("row.text"), mention_pattern(F.col("names")))
    interleaved = F.zip_with(
        segments, "replacements", lambda x, y: F.concat_ws("", x, y)
    )
    text = F.coalesce(F.array_join(interleaved, ""), "row.text")
    replaced = detected.join(replacements, "serial", "left").withColumn("text", text)
    new_columns = {"text": F.col("text")}
    clean_columns = {}
    if length_type := dict(docs.dtypes).get("n_chars"):
        new_columns["n_chars"] = F.length("text").cast(length_type)
    if with_count:
        new_columns["n_replaced"], clean_columns["n_replaced"] = F.size(
            "mentions"
        ), F.lit(0)
    return unpack_rows(rows.filter(~may_have_pii), **clean_columns).union(
        unpack_rows(replaced, **new_columns)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (kind, value) a unique `surrogate` that matches no real value."""
    pending = originals = materialize(entities.distinct(), "entities")
    reserved = originals.toDF("kind", "surrogate")
    assigned = None
    attempts = range(1)
    while True:
        attempts_df = pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
        available = with_surrogate_candidates(attempts_df, key).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        deduplicated = available.groupBy("kind", "surrogate")
        deduplicated = deduplicated.agg(
            F.min(F.struct("attempt", "seed", "value")).alias("winner")
        )
        resolved = deduplicated.groupBy("kind", "winner.value")
        resolved = resolved.agg(
            F.min_by("surrogate", "winner.attempt").alias("surrogate")
        )
        resolved = materialize(resolved, "surrogates")
        assigned = resolved if assigned is None else assigned.union(resolved)
        if resolved.count() == pending.count():
            return assigned
        pending = materialize(
            pending.join(resolved, _ENTITY_KEYS, "left_anti"), "entities"
        )
        reserved = reserved.union(resolved.select("kind", "surrogate"))
        attempts = range(attempts.stop, attempts.stop + MAX_RETRIES)
