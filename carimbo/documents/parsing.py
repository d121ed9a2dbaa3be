"""Parse landed XML files and validate that each document can be flattened in full."""

from collections import defaultdict
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from carimbo.documents import layout
from carimbo.documents.layout import COLUMNS, FlatColumn, ColumnKind
from carimbo.documents.xml_reader import Group, parsed_type, read_documents
from carimbo.functions.files import base_name, document_model, is_xml_name
from carimbo.functions.text import MISSING
from carimbo.operators.dedupe import latest_per_key

OK = "ok"

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Struct field that holds the child matched by a ``*`` step.
_WILDCARD_FIELD = "_chosen"
_SKIPPED_STEP = ""

# Top-level groups that apply only to some models. Other models neither use nor validate them.
_READ_CONDITIONS = {
    "total": f"model IN {layout.INVOICE_MODELS}",
    "rem": f"model = '{layout.FREIGHT_MODEL}'",
    "toma": f"model = '{layout.TRANSPORT_SERVICE_MODEL}'",
    "dest": f"model IS DISTINCT FROM '{layout.TRANSPORT_SERVICE_MODEL}'",
}


def parse_documents(
    files_df: DataFrame, strict: bool = True, texts: Collection[str] | None = None
) -> DataFrame:
    """Parse and validate XML files, returning one row per file without a shuffle.

    ``files_df`` must have ``file_path`` and ``xml_text``; other columns pass through. Adds ``model`` (from the file
    name), ``node_path`` (the information node's path), ``node`` (its raw values) and the validation result:

    * ``status``: ``ok``, or the first failure among ``malformed``, ``no_info_node``, ``bad_group``, ``bad_number``
    * ``problem``: the error message
    * ``line_count``: the number of flattened rows the file produces

    If ``strict`` is false, empty groups are treated as missing and repeated groups use their first occurrence.
    If given, ``texts`` selects the text columns to read. Amounts and groups are always read, so it does not
    affect validation.
    """
    raw_df = (
        files_df.where(is_xml_name("file_path"))
        .withColumns(
            {
                "model": document_model("file_path"),
                "xml": col("xml_text").cast("binary"),
            }
        )
        .drop("xml_text")
    )
    passthrough_schema = raw_df.drop("xml").schema
    node_spec = _build_group_spec([], _build_element_paths(texts))
    schema = StructType(
        [
            *passthrough_schema,
            StructField("parsed", from_arrow_type(parsed_type(node_spec))),
        ]
    )
    error_exprs = {
        "malformed": "syntax_error",
        "no_info_node": "IF(node_path IS NULL, 'no element has exactly one ide group', NULL)",
        "bad_group": (
            f"{_first_invalid_group_sql()} || ' is repeated, or is no group'"
            if strict
            else "NULL"
        ),
        "bad_number": f"{_first_invalid_amount_sql()} || ' is no decimal number'",
    }
    cases = " ".join(
        f"WHEN {error_expr} IS NOT NULL THEN '{status}'"
        for status, error_expr in error_exprs.items()
    )
    return (
        raw_df.mapInArrow(partial(read_documents, node_spec), schema)
        .selectExpr(*passthrough_schema.names, "parsed.*")
        .selectExpr("*", f"CASE {cases} ELSE '{OK}' END AS status")
        .selectExpr(
            *passthrough_schema.names,
            "status",
            f"IF(status = '{OK}', NULL, coalesce({', '.join(error_exprs.values())})) AS problem",
            "node_path",
            f"IF(status = '{OK}', greatest(size(node.det), 1L), 0L) AS line_count",
            "node",
        )
    )


def filter_accepted(documents_df: DataFrame) -> DataFrame:
    """Return the parsed documents that passed validation."""
    return documents_df.where(col("status") == OK)


def get_rejections(documents_df: DataFrame) -> DataFrame:
    """Return one row per rejected document, with the access key taken from its file name."""
    return documents_df.where(col("status") != OK).select(
        "file_path",
        substring_index(base_name("file_path"), ".", 1).alias("chave_acesso"),
        col("status").alias("reason"),
        col("problem").alias("erro"),
    )


def require_key(documents_df: DataFrame) -> DataFrame:
    """Reject documents without an ID as ``no_key``, since they cannot be matched to stored or resent versions."""
    is_missing_key = (col("status") == OK) & (
        coalesce("node._Id", lit(MISSING)) == MISSING
    )
    return documents_df.withColumns(
        {
            "status": when(is_missing_key, "no_key").otherwise(col("status")),
            "problem": when(is_missing_key, "the information node has no Id").otherwise(
                col("problem")
            ),
            "line_count": when(is_missing_key, 0).otherwise(col("line_count")),
        }
    )


def get_latest_versions(documents_df: DataFrame) -> DataFrame:
    """Return the latest accepted document per ``chave_acesso`` by landing time, breaking ties by greatest path."""
    keyed_df = filter_accepted(documents_df).withColumn("chave_acesso", col("node._Id"))
    return latest_per_key(
        keyed_df.where(col("chave_acesso") != MISSING),
        ["chave_acesso"],
        ["landed_at", "file_path"],
    )


def get_parsed_columns(documents_df: DataFrame) -> list[FlatColumn]:
    """Return the columns whose source elements are present in the parsed schema."""
    node_type = documents_df.schema["node"].dataType

    def is_in_schema(column: FlatColumn) -> bool:
        group_type = node_type
        for step in column.steps:
            field_type = group_type[_field_name(step)].dataType
            group_type = (
                field_type.elementType
                if isinstance(field_type, ArrayType)
                else field_type
            )
        return all(
            _field_name(element) in group_type.names for element in column.elements
        )

    return [column for column in COLUMNS if is_in_schema(column)]


def raw_text_sql(column: FlatColumn) -> str:
    """Build SQL for a column's raw text, referencing ``model``, ``node`` and, for item columns, ``item``.

    The expression is null if the element is missing or does not apply to the document.
    """
    fields = [
        _field_name(step) + ("[0]" if step == layout.DOCUMENT_REFERENCE_TAG else "")
        for step in column.steps
    ]
    group_expr = ".".join(
        ["item", *fields[1:]] if column.is_per_item else ["node", *fields]
    )
    candidates = [f"{group_expr}.{_field_name(element)}" for element in column.elements]
    text_expr = (
        f"coalesce({', '.join(candidates)})" if len(candidates) > 1 else candidates[0]
    )
    if column.kind is ColumnKind.LEVIED:
        return f"IF({group_expr}.{layout.TAX_BASE_TAG} IS NULL, NULL, {text_expr})"
    top_group = column.path.split("/")[0]
    if top_group == "dest":
        return f"IF({_READ_CONDITIONS[top_group]}, {text_expr}, {raw_text_sql(_to_service_taker_column(column))})"
    return (
        f"IF({_READ_CONDITIONS[top_group]}, {text_expr}, NULL)"
        if top_group in _READ_CONDITIONS
        else text_expr
    )


def _to_service_taker_column(column: FlatColumn) -> FlatColumn:
    """Remap a customer column for transport services, which have a service taker instead of a recipient."""
    return column._replace(
        path=column.path.replace("dest/", "toma/").replace("enderDest/", "enderToma/")
    )


def _build_element_paths(texts: Collection[str] | None) -> list[list[str]]:
    """Build all element paths. Pruned text columns end in ``_SKIPPED_STEP`` so their groups are still validated."""

    def select_elements(column: FlatColumn) -> list[str]:
        is_selected = (
            texts is None
            or column.is_number
            or column.name in (*texts, "ide_data_emissao")
        )
        return column.elements if is_selected else [_SKIPPED_STEP]

    taker_columns = [
        _to_service_taker_column(column)
        for column in COLUMNS
        if column.path.startswith("dest/")
    ]
    return [
        [*column.steps, element]
        for column in (*COLUMNS, *taker_columns)
        for element in select_elements(column)
    ]


def _field_name(step: str) -> str:
    return _WILDCARD_FIELD if step.endswith("*") else step.replace("@", "_")


def _build_group_spec(steps: list[str], paths: list[list[str]]) -> Group:
    """Recursively build the parsing spec for the group at ``steps`` from the ``paths`` relative to it."""
    step = steps[-1] if steps else ""
    leaf_names = dict.fromkeys(
        path[0] for path in paths if len(path) == 1 and path[0] != _SKIPPED_STEP
    )
    paths_by_child = defaultdict(list)
    for first, *rest in paths:
        if rest:
            paths_by_child[first].append(rest)
    return Group(
        path="/".join(steps),
        field=_field_name(step),
        tag=step.removesuffix("*"),
        attributes=tuple(name[1:] for name in leaf_names if name.startswith("@")),
        leaves=frozenset(name for name in leaf_names if not name.startswith("@")),
        amounts=frozenset(
            column.elements[0]
            for column in COLUMNS
            if column.is_number and column.steps == steps
        ),
        groups=tuple(
            _build_group_spec([*steps, name], subpaths)
            for name, subpaths in paths_by_child.items()
        ),
        by_prefix=step.endswith("*"),
        repeats=step in (layout.ITEM_TAG, layout.DOCUMENT_REFERENCE_TAG),
        first_decides=step == layout.DOCUMENT_REFERENCE_TAG,
        may_be_empty=step in layout.ALLOWED_EMPTY_TAGS,
    )


def _first_invalid_group_sql() -> str:
    cases = " ".join(
        f"WHEN '{group}' THEN {condition}"
        for group, condition in _READ_CONDITIONS.items()
    )
    return f"get(filter(bad_groups, path -> CASE substring_index(path, '/', 1) {cases} ELSE true END), 0)"


def _first_invalid_amount_sql() -> str:
    """Build SQL that validates amounts before items are exploded, since one invalid amount rejects the document."""
    numeric_columns = [column for column in COLUMNS if column.is_number]
    totals_check = _first_non_numeric_sql(
        [column for column in numeric_columns if not column.is_per_item]
    )
    item_check = _first_non_numeric_sql(
        [column for column in numeric_columns if column.is_per_item]
    )
    return f"coalesce({totals_check}, array_min(transform(node.det, item -> {item_check})))"


def _first_non_numeric_sql(columns: list[FlatColumn]) -> str:
    """Build SQL for the path of the first amount that is present but non-numeric, or null if there is none."""
    text_exprs = ", ".join(raw_text_sql(column) for column in columns)
    paths = ", ".join(f"'{column.path}'" for column in columns)
    position = f"array_position(transform(array({text_exprs}), text -> text RLIKE r'{_DECIMAL_PATTERN}'), false)"
    return f"get(array({paths}), int({position}) - 1)"
