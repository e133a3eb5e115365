"""Flattening schemaless candidate documents into a root table and child tables.

Documents are parsed once into Spark's Variant type, which keeps each value's JSON type.
Naming rules:
  * the root table is named after the collection;
  * a nested object's fields get paths joined by '_' (contact_source_channel);
  * an array at path p of table t becomes table t + '_' + p whose rows are its elements:
    a scalar element has path 'val', an object element its own field paths, and arrays
    inside elements nest the same way;
  * a field seen with several JSON types gets one column per type (age_int, age_str).
Two different paths that would get the same name make the job fail.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.functions.json_types import ARRAY, OBJECT, SCALAR_TYPES, field, field_of_type, json_type, parse_or_fail, typed
from hrlake.session import checkpoint_root

ROOT_TABLE = "candidate_documents"
SEP = "_"
ELEMENT_PATH = "val"
KEY_NAMES = ("doc_id", "pos")
# The column that holds a document's inputs to the hiring model until it is scored.
MODEL_INPUTS = "_model_inputs"
# A JSON number with a fraction or exponent, and all that may stand between two of them: texts as a
# whole, integers, and anything else. Possessive, so long documents need no deep recursion.
DECIMAL = r"-?[0-9]++[.eE][0-9.eE+-]*+"
BEFORE_DECIMAL = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
# Nesting levels that one query plan may cover.
PLAN_LEVELS = 12
_SPARK_TYPES = {"int": T.LongType(), "float": T.DoubleType(), "str": T.StringType(), "bool": T.BooleanType()}


def parsed(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """doc_id and the document as a Variant ``v``; a document that is not JSON fails the job.

    Documents that are already parsed (a ``v`` column) pass through, so a job can parse
    once, checkpoint, and hand the parsed rows to every flattening step.
    """
    if "v" in docs.columns and doc_col not in docs.columns:
        return docs.select("doc_id", "v")
    return docs.select("doc_id", parse_or_fail(F.col(doc_col)).alias("v"))


def json_path(segments) -> str:
    """A Variant path such as $.contact['source'] for a list of object keys."""
    out = "$"
    for s in segments:
        out += f".{s}" if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", s) else "['" + s.replace("'", "\\'") + "']"
    return out


def _join_name(prefix: Column, name: Column) -> Column:
    return F.when(prefix == "", name).otherwise(F.concat(prefix, F.lit(SEP), name))


def _children(nested: DataFrame) -> DataFrame:
    """Open one level: object fields keep their table, array elements start a child table.

    A child keeps its Variant value only when it is itself an object or array; scalars
    carry just their type, so long text is never held between passes.
    """
    is_object = F.col("_t") == OBJECT
    fields = F.map_entries(F.try_variant_get(F.col("v"), "$", "map<string,variant>"))
    elements = F.transform(F.try_variant_get(F.col("v"), "$", "array<variant>"),
                           lambda e: F.struct(F.lit(None).cast("string").alias("key"), e.alias("value")))
    # One explode for both kinds: a union would double the partitions on every level.
    opened = nested.select("*", is_object.alias("_o"), F.explode(F.when(is_object, fields).otherwise(elements)).alias("_e"))
    child = F.concat(F.col("table_name"), F.lit(SEP), F.when(F.col("path") == "", F.lit(ELEMENT_PATH)).otherwise(F.col("path")))
    both = opened.select(
        F.when(F.col("_o"), F.col("table_name")).otherwise(child).alias("table_name"),
        F.when(F.col("_o"), _join_name(F.col("path"), F.col("_e.key"))).otherwise("").alias("path"),
        F.when(F.col("_o"), F.col("raw_table")).otherwise(
            F.concat("raw_table", F.array(F.concat_ws("\u0000", "raw_path")))).alias("raw_table"),
        F.when(F.col("_o"), F.concat("raw_path", F.array("_e.key"))).otherwise(F.array().cast("array<string>")).alias("raw_path"),
        F.col("_e.value").alias("_v")).withColumn("_t", json_type(F.col("_v")))
    return both.select("table_name", "path", "raw_table", "raw_path", "_t",
                       F.when(F.col("_t").isin(OBJECT, ARRAY), F.col("_v")).alias("v"))


def leaf_counts(docs: DataFrame) -> list:
    """Rows of (table_name, path, type, raw_table, raw_path, n) for every scalar value found.

    One nesting level per pass: scalars are counted, objects and arrays are opened. Each
    pass's frontier is persisted so the next pass does not re-parse the documents, and is
    released at the end. Only the per-(table, path, type) counts reach the driver; their
    number is the number of distinct fields, not of documents.
    """
    checkpoint_root(docs.sparkSession)
    root = parsed(docs).select(
        F.lit(ROOT_TABLE).alias("table_name"), F.lit("").alias("path"),
        F.array().cast("array<string>").alias("raw_table"), F.array().cast("array<string>").alias("raw_path"),
        json_type(F.col("v")).alias("_t"), F.col("v"))
    frontier, persisted, counts = root, [], []
    try:
        while True:
            if frontier is not root:  # whole documents are cheaper to read again than to keep
                if len(persisted) % PLAN_LEVELS == PLAN_LEVELS - 1:
                    frontier = frontier.checkpoint()  # keeps the plan of deep documents short
                frontier = frontier.persist(StorageLevel.MEMORY_AND_DISK)
                persisted.append(frontier)
                counts += (frontier.filter(F.col("_t").isin(*SCALAR_TYPES))
                           .groupBy("table_name", F.when(F.col("path") == "", F.lit(ELEMENT_PATH)).otherwise(F.col("path")).alias("path"),
                                    F.col("_t").alias("type"), "raw_table", "raw_path").agg(F.count(F.lit(1)).alias("n")).collect())
            nested = frontier.filter(F.col("_t").isin(OBJECT, ARRAY))
            if persisted and nested.isEmpty():
                return counts
            frontier = _children(nested)
    finally:
        for df in persisted:
            df.unpersist()


def check_names(rows) -> None:
    """Fail when two different key paths would get the same table, or table and column, name."""
    tables: dict[str, set] = {}
    for r in rows:
        tables.setdefault(r["table_name"], set()).add(tuple(r["raw_table"]))
    shared = sorted(name for name, raw in tables.items() if len(raw) > 1)
    if shared:
        raise ValueError(f"two arrays map to the table {shared[0]}")
    sources: dict[tuple[str, str], set] = {}
    for r in rows:
        sources.setdefault((r["table_name"], r["path"]), set()).add((tuple(r["raw_table"]), tuple(r["raw_path"])))
    clashes = sorted(name for name, raw in sources.items() if len(raw) > 1)
    if clashes:
        table, path = clashes[0]
        raise ValueError(f"two document paths map to the name {table}.{path}")


def discover_schema(docs: DataFrame) -> DataFrame:
    """(table_name, path, type, n): every output table, field path and JSON type, with value counts."""
    rows = leaf_counts(docs)
    check_names(rows)
    totals: dict[tuple[str, str, str], int] = {}
    for r in rows:
        key = (r["table_name"], r["path"], r["type"])
        totals[key] = totals.get(key, 0) + r["n"]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType()),
                           T.StructField("type", T.StringType()), T.StructField("n", T.LongType())])
    return docs.sparkSession.createDataFrame([(*k, n) for k, n in sorted(totals.items())], schema)


def root_columns(schema_rows: list[tuple[str, list[str], str]]) -> list[tuple[str, list[str], str]]:
    """(column name, key path, type) for a table's scalar fields, with mixed fields split by type.

    Names differ even when case is ignored, and from the key columns: fields of one type keep
    theirs first, and a name that is taken gets the next free number.
    """
    types: dict[tuple[str, tuple[str, ...]], set[str]] = {}
    for name, raw_path, kind in schema_rows:
        types.setdefault((name, tuple(raw_path)), set()).add(kind)
    cols, taken = [], set(KEY_NAMES)
    for (name, raw_path), kinds in sorted(types.items(), key=lambda item: (len(item[1]) > 1, item[0])):
        for kind in sorted(kinds):
            wanted = free = name if len(kinds) == 1 else f"{name}{SEP}{kind}"
            number = 1
            while free.lower() in taken:
                number += 1
                free = f"{wanted}{SEP}{number}"
            taken.add(free.lower())
            cols.append((free, list(raw_path), kind))
    return sorted(cols)


def flatten_root(docs: DataFrame, *more: Column) -> DataFrame:
    """One row per document with one column per discovered root path (and type, when mixed).

    ``more`` are further columns computed from the parsed document ``v``.
    """
    rows = [r for r in leaf_counts(docs) if r["table_name"] == ROOT_TABLE]
    check_names(rows)
    cols = root_columns([(r["path"], r["raw_path"], r["type"]) for r in rows])
    v = F.col("v")
    return parsed(docs).select("doc_id", *[field_of_type(v, json_path(raw), kind).alias(name)
                                          for name, raw, kind in cols], *more)


def typed_columns(v: Column, path: str, prefix: str) -> list[Column]:
    """``prefix``_int, _float, _str and _bool for the value at ``path``: only its type's column is set."""
    value = field(v, path)
    return [typed(value, kind).alias(f"{prefix}{SEP}{kind}") for kind in SCALAR_TYPES]


def field_types(docs: DataFrame, key: str, prefix: str) -> DataFrame:
    """doc_id and one column per JSON type for a top-level field whose type varies."""
    return parsed(docs).select("doc_id", *typed_columns(F.col("v"), json_path([key]), prefix))


def contact(docs: DataFrame) -> DataFrame:
    """The nested contact object as columns; a value of the wrong JSON type reads as NULL."""
    v = F.col("v")
    return parsed(docs).select(
        "doc_id",
        field_of_type(v, "$.contact.city", "str").alias("contact_city"),
        field_of_type(v, "$.contact.remote", "bool").alias("contact_remote"),
        field_of_type(v, "$.contact.phone", "str").alias("contact_phone"),
        field_of_type(v, "$.contact.source.channel", "str").alias("contact_source_channel"),
        field_of_type(v, "$.contact.source.referrer_id", "int").alias("contact_source_referrer_id"))


def _elements(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def skills(docs: DataFrame) -> DataFrame:
    """One row per element of each skills array: doc_id, pos from 0, the element when text."""
    exploded = parsed(docs).select("doc_id", F.posexplode(_elements(F.col("v"), "$.skills")).alias("pos", "e"))
    return exploded.select("doc_id", F.col("pos").cast("int"), typed(F.col("e"), "str").alias("val"))


def interviews(docs: DataFrame) -> DataFrame:
    """One row per interview: its round (integer) and its score split into int and float."""
    exploded = parsed(docs).select("doc_id", F.posexplode(_elements(F.col("v"), "$.interviews")).alias("pos", "e"))
    e = F.col("e")
    return exploded.select("doc_id", F.col("pos").cast("int"),
                           field_of_type(e, "$.round", "int").alias("round"),
                           field_of_type(e, "$.score", "int").alias("score_int"),
                           field_of_type(e, "$.score", "float").alias("score_float"))


def interview_panel(docs: DataFrame) -> DataFrame:
    """One row per panel member of each interview: doc_id, interview_pos, pos, the member when text."""
    interviews_ = parsed(docs).select(
        "doc_id", F.posexplode(_elements(F.col("v"), "$.interviews")).alias("interview_pos", "e"))
    members = interviews_.select("doc_id", "interview_pos",
                                 F.posexplode(_elements(F.col("e"), "$.panel")).alias("pos", "m"))
    return members.select("doc_id", F.col("interview_pos").cast("int"), F.col("pos").cast("int"),
                          typed(F.col("m"), "str").alias("val"))


def document_stats(docs: DataFrame) -> DataFrame:
    """doc_id, number of top-level keys (including _id) and length in code points."""
    keys = F.try_variant_get(F.parse_json(F.col("doc")), "$", "map<string,variant>")
    return docs.select("doc_id", F.size(F.map_keys(keys)).cast("int").alias("n_fields"),
                       F.char_length("doc").cast("int").alias("n_chars"))


def model_inputs() -> Column:
    """The model's inputs from a parsed document: text fields when text, Age when a JSON integer."""
    v = F.col("v")
    return F.struct(
        field_of_type(v, "$.Gender", "str").alias("gender"),
        field_of_type(v, "$.Age", "int").alias("age"),
        field_of_type(v, "$.Position", "str").alias("position"),
        field_of_type(v, "$.Status", "str").alias("status")).alias(MODEL_INPUTS)


def canonical_digest(doc: Column) -> Column:
    """A digest equal for two JSON texts exactly when they hold the same keys, values and JSON types.

    Variant parsing drops white space and orders object keys, but writes 4.0 like 4. A second
    copy, in which every number with a fraction or exponent is a word, keeps those apart.
    """
    marked = F.regexp_replace(doc, BEFORE_DECIMAL + DECIMAL, '$1"decimal"')
    return F.sha2(F.concat_ws("\u0001", F.to_json(F.parse_json(doc)), F.to_json(F.parse_json(marked))), 256)


def jsonl_lines(docs: DataFrame) -> DataFrame:
    """Each document as one line of JSON text (line breaks between tokens become blanks)."""
    return docs.select(F.regexp_replace(F.col("doc"), "[\\r\\n]+", " ").alias("value"))


def child_tables(docs: DataFrame, *more: Column) -> dict[str, DataFrame]:
    """The root table and one table per array path, keyed by table name.

    A child table row is one array element: doc_id, the positions of its enclosing
    elements (``<array>_pos``), its own ``pos``, then its typed fields. ``more`` are further
    columns of the root table computed from the parsed document ``v``.
    """
    rows = leaf_counts(docs)
    check_names(rows)
    tables: dict[str, dict] = {}
    for r in rows:
        entry = tables.setdefault(r["table_name"], {"raw_table": list(r["raw_table"]), "rows": []})
        entry["rows"].append((r["path"], list(r["raw_path"]), r["type"]))
    out = {}
    base = parsed(docs)
    for name, entry in sorted(tables.items()):
        frame, keys = base, ["doc_id"]
        chain = entry["raw_table"]
        for depth, segment in enumerate(chain):
            segs = segment.split("\u0000") if segment else []
            pos_name = "pos" if depth == len(chain) - 1 else f"{'_'.join(segs) or ELEMENT_PATH}_pos"
            frame = frame.select(*keys, F.posexplode(_elements(F.col("v"), json_path(segs))).alias(pos_name, "v"))
            keys = keys + [pos_name]
        cols = root_columns(entry["rows"])
        out[name] = frame.select(*keys, *[field_of_type(F.col("v"), json_path(raw), kind).alias(col)
                                          for col, raw, kind in cols], *(more if name == ROOT_TABLE else ()))
    return out
