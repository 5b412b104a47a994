"""Pseudonymise a corpus by replacing PII and secrets with realistic, consistent surrogates."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lingomart.llm.columns import unique_column_name
from lingomart.llm.entities import EntityFinder
from lingomart.llm.names import GIVEN_NAMES
from lingomart.llm.surrogates import SurrogateGenerator, format_like_mention
from lingomart.operators.skew import join_salted, keep_first
from lingomart.sources.scratch import materialize

_ENTITY_KEY = ["kind", "value"]
_ATTEMPTS_PER_PASS = 4
_MENTIONS_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, value: string, gender: string>>"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: dict[str, str | None] = GIVEN_NAMES
) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card and account numbers, and secrets.

    Each entity maps to one surrogate across the corpus regardless of formatting, and a standalone
    surname or given name is replaced consistently with the full name. Surrogates are unique and
    never equal the real value of a detected entity. ``given_names`` maps the names used to detect
    people to the gender of their surrogates. Keep ``key`` and the checkpoint folder private:
    documents with detected PII, the only ones shuffled, are stored there unredacted.

    Returns every row of ``docs`` with the updated ``text`` and a ``surrogate_spans`` column holding
    the ``start``, ``end`` and ``kind`` of each surrogate. An existing column of that name is
    overwritten. Texts are scanned in full; null, empty and PII-free texts are unchanged. No other
    column is read, so duplicate rows produce identical output. Empty input returns no rows.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    pii_col, id_col, edits_col = (
        unique_column_name(docs, base) for base in ("found", "row", "edits")
    )
    scanned = docs.withColumn(pii_col, _find_mentions(EntityFinder(given_names)))
    pii_docs = scanned.where(F.size(pii_col) > 0).withColumn(
        id_col, F.monotonically_increasing_id()
    )
    pii_docs = materialize(pii_docs, "mentions")

    mentions = pii_docs.select(id_col, F.inline(pii_col))
    entities = mentions.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender"))
    edit = F.struct("start", "end", "kind", "surrogate")
    by_row = join_salted(
        mentions, assign_surrogates(entities, key), _ENTITY_KEY, id_col
    ).groupBy(id_col)
    updated = pii_docs.join(
        by_row.agg(F.sort_array(F.collect_list(edit)).alias(edits_col)), id_col
    )
    updated = updated.withColumn(edits_col, _apply_edits(edits_col)).withColumns(
        {"text": F.col(edits_col)["text"], "surrogate_spans": F.col(edits_col)["spans"]}
    )
    clean_docs = scanned.where(F.size(pii_col) == 0).withColumn(
        "surrogate_spans", F.array().cast(_SPANS_SCHEMA)
    )
    return clean_docs.drop(pii_col).unionByName(
        updated.drop(pii_col, id_col, edits_col)
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Map distinct entities (``kind``, ``value``, ``gender``) to distinct ``surrogate`` values.

    Each pass generates several candidates per unassigned entity and discards those that collide
    with a real value or an assigned surrogate. If entities share a candidate, it goes to the one
    with the lowest attempt number.
    """

    @F.arrow_udf("string")
    def generate_candidates(records: pa.Array) -> pa.Array:
        generator = SurrogateGenerator(key)
        return pa.array(
            [generator.propose(**record) for record in records.to_pylist()], pa.string()
        )

    state = materialize(
        entities.withColumn("surrogate", F.lit(None).cast("string")), "entities"
    )
    offset = 0
    while not (pending := state.where("surrogate IS NULL").drop("surrogate")).isEmpty():
        attempts = F.explode(
            F.sequence(F.lit(offset), F.lit(offset + _ATTEMPTS_PER_PASS - 1))
        )
        candidate = generate_candidates(F.struct(*_ENTITY_KEY, "gender", "attempt"))
        candidates = pending.withColumn("attempt", attempts).withColumn(
            "surrogate", candidate
        )
        reserved = state.select(
            F.explode(F.array_compact(F.array("value", "surrogate")))
        )
        available = candidates.join(
            reserved.toDF("surrogate"), "surrogate", "left_anti"
        )
        by_entity = keep_first(
            available, ["surrogate"], ["attempt", *_ENTITY_KEY]
        ).groupBy(*_ENTITY_KEY)
        selected = by_entity.agg(F.min_by("surrogate", "attempt").alias("surrogate"))
        assigned = state.where("surrogate IS NOT NULL")
        state = materialize(
            assigned.unionByName(pending.join(selected, _ENTITY_KEY, "left")),
            "entities",
        )
        offset += _ATTEMPTS_PER_PASS
    return state.select(*_ENTITY_KEY, "surrogate")


def _find_mentions(finder: EntityFinder) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_MENTIONS_SCHEMA))

    @F.arrow_udf(_MENTIONS_SCHEMA)
    def find_mentions(texts: pa.Array) -> pa.Array:
        return pa.array(finder.mentions(texts), arrow_type)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it again.
    return find_mentions.asNondeterministic()("text")


def _apply_edits(edits_col: str) -> Column:
    schema = DataType.fromDDL(f"text string, spans {_SPANS_SCHEMA}")
    arrow_type = to_arrow_type(schema)

    def rewrite_text(text: str, replacements: list[dict]) -> tuple[str, list[tuple]]:
        parts, spans, cursor, shift = [], [], 0, 0
        for start, end, entity_kind, surrogate in map(dict.values, replacements):
            formatted = format_like_mention(text[start:end], entity_kind, surrogate)
            parts += [text[cursor:start], formatted]
            spans.append((start + shift, start + shift + len(formatted), entity_kind))
            cursor = end
            shift = shift + len(formatted) - (end - start)
        return "".join(parts) + text[cursor:], spans

    @F.arrow_udf(schema)
    def rewrite(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        return pa.array(
            map(rewrite_text, texts.to_pylist(), replacements.to_pylist()), arrow_type
        )

    return rewrite("text", edits_col)
