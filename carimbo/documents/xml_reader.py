"""Parse XML into structs of raw element text, the only step Spark's built-in XML functions cannot handle.

``from_xml`` accepts text after the root element, matches names case-insensitively, loses child order, cannot
distinguish an empty group from one with unknown children, and requires the envelope to be known in advance.
Each of these affects which documents are accepted or which values are read, so the XML is parsed with expat,
one Arrow batch at a time. Defaults, numeric validation and model-specific rules all stay in Spark.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa

# Python objects use far more memory than the raw XML, so each batch is converted in small chunks.
_DOCUMENTS_PER_CHUNK = 256

EVENTS_TYPE = pa.list_(
    pa.struct(
        {"event_type": pa.string(), "access_key": pa.string(), "reason": pa.string()}
    )
)

# Event elements that hold the access key of an invoice, a bill of lading or a manifest.
_EVENT_KEYS = ("chNFe", "chCTe", "chMDFe")


@dataclass(frozen=True, slots=True)
class Group:
    """Parsing spec for a container element: the values to extract and the target struct field."""

    path: str
    field: str
    tag: str
    attributes: tuple[str, ...]
    leaves: frozenset[str]
    amounts: frozenset[str]
    groups: tuple["Group", ...]
    by_prefix: bool
    repeats: bool
    first_decides: bool
    may_be_empty: bool

    def arrow_type(self) -> pa.DataType:
        fields = (
            [("_tag", pa.string()), ("_children", pa.int32())]
            if self.by_prefix or self.repeats
            else []
        )
        fields += [(f"_{name}", pa.string()) for name in self.attributes]
        fields += [(name, pa.string()) for name in sorted(self.leaves)]
        fields += [(group.field, group.arrow_type()) for group in self.groups]
        # A validation-only group may have no fields, but a struct requires at least one.
        return (
            pa.list_(pa.struct(fields))
            if self.repeats
            else pa.struct(fields or [("_children", pa.int32())])
        )


def parsed_type(node: Group) -> pa.StructType:
    """Return the Arrow type of the ``parsed`` column produced by ``read_documents``."""
    return pa.struct(
        {
            "syntax_error": pa.string(),
            "node_path": pa.string(),
            "bad_groups": pa.list_(pa.string()),
            "node": node.arrow_type(),
        }
    )


def read_documents(
    node: Group, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``xml`` column (UTF-8 bytes) with the ``parsed`` struct column."""
    result_type, name_cache = parsed_type(node), {}
    for batch in batches:
        for start in range(0, batch.num_rows, _DOCUMENTS_PER_CHUNK):
            chunk = batch.slice(start, _DOCUMENTS_PER_CHUNK)
            parsed = [
                _read_document(xml, node, name_cache)
                for xml in chunk["xml"].to_pylist()
            ]
            yield chunk.drop_columns("xml").append_column(
                "parsed", pa.array(parsed, result_type)
            )
        name_cache.clear()


def count_element_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count elements, documents and empty elements per batch for each path under the information node."""
    for batch in batches:
        element_counts, doc_counts, empty_counts, name_cache = (
            Counter(),
            Counter(),
            Counter(),
            {},
        )
        for xml in batch["xml"]:
            try:
                _, node = _find_information_node(_parse(xml.as_py(), name_cache))
            except expat.ExpatError:
                continue
            descendants = [] if node is None else list(_walk(list(node)))
            element_counts.update(path for path, _ in descendants)
            doc_counts.update({path for path, _ in descendants})
            empty_counts.update(
                path for path, element in descendants if _is_empty(element)
            )
        if element_counts:
            counts = [
                [counter[p] for p in element_counts]
                for counter in (element_counts, doc_counts, empty_counts)
            ]
            yield pa.record_batch(
                [list(element_counts), *counts],
                names=["path", "elements", "documents", "empty"],
            )


def read_events(texts: pa.Array) -> pa.Array:
    """Extract ``evento/infEvento`` elements at any depth from each file's UTF-8 bytes, in document order."""
    name_cache = {}
    return pa.array(
        [_read_events(xml.as_py(), name_cache) for xml in texts], EVENTS_TYPE
    )


def _read_events(xml: bytes | None, name_cache: dict[str, str]) -> list[dict]:
    try:
        root = _parse(xml, name_cache)
    except expat.ExpatError:
        return []
    event_children = {child for parent in root.iter("evento") for child in parent}
    return [
        {
            "event_type": _text(event.find("tpEvento")),
            "access_key": _text(
                next((child for child in event if child.tag in _EVENT_KEYS), None)
            ),
            "reason": _text(next(event.iter("xJust"), None)),
        }
        for event in root.iter("infEvento")
        if event in event_children
    ]


def _text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext()).strip() or None


def _parse(xml: bytes | None, name_cache: dict[str, str]) -> Element:
    """Parse XML without namespace processing to preserve names as written. External entities are never loaded."""
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8", intern=name_cache)
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(xml or b"", True)
    return builder.close()


def _walk(elements: list[Element]) -> Iterator[tuple[str, Element]]:
    """Yield ``(path, element)`` for the given elements and their descendants, in document order."""
    stack = [(element.tag, element) for element in reversed(elements)]
    while stack:
        path, element = stack.pop()
        yield path, element
        if len(element):
            stack += [(f"{path}/{child.tag}", child) for child in reversed(element)]


def _find_information_node(root: Element) -> tuple[str, Element] | tuple[None, None]:
    """Find the first element with exactly one ``ide`` child, where that child is a group."""
    for path, element in _walk([root]):
        ide_elements = element.findall("ide")
        if len(ide_elements) == 1 and _is_group(ide_elements[0]):
            return path, element
    return None, None


def _read_document(xml: bytes | None, node: Group, name_cache: dict[str, str]) -> dict:
    try:
        path, element = _find_information_node(_parse(xml, name_cache))
    except expat.ExpatError as error:
        return {"syntax_error": "not UTF-8 text" if xml is None else str(error)}
    if element is None:
        return {}
    bad_groups: list[str] = []
    return {
        "node_path": path,
        "node": _read_group(element, node, bad_groups),
        "bad_groups": bad_groups,
    }


def _read_group(element: Element, group: Group, bad_groups: list[str]) -> dict:
    """Extract a group's raw values, appending the paths of duplicate or non-group containers to ``bad_groups``."""
    leaves = group.leaves
    values = {
        child.tag: _serialize_group(child) if len(child) else (child.text or "").strip()
        for child in element[::-1]
        if child.tag in leaves
    }
    if group.amounts and len(values) < len(element) > len(
        {child.tag for child in element}
    ):
        # A duplicated amount is ambiguous, so treat it as empty.
        values |= {name: "" for name in group.amounts if len(element.findall(name)) > 1}
    if group.by_prefix or group.repeats:
        values["_tag"], values["_children"] = element.tag, len(element)
    for name in group.attributes:
        values[f"_{name}"] = element.get(name)
    for spec in group.groups:
        matches = (
            _find_children_by_prefix(element, spec.tag)
            if spec.by_prefix
            else element.findall(spec.tag)
        )
        if not matches:
            continue
        # The common case, a single element with children, needs no further validation.
        if len(matches) > 1 or not len(matches[0]):
            if spec.may_be_empty and len(matches) == 1 and _is_empty(matches[0]):
                continue
            to_validate = matches[:1] if spec.first_decides else matches
            if (len(matches) > 1 and not spec.repeats) or not all(
                map(_is_group, to_validate)
            ):
                bad_groups.append(spec.path)
        if spec.repeats:
            values[spec.field] = [
                _read_group(child, spec, bad_groups) for child in matches
            ]
        else:
            values[spec.field] = _read_group(matches[0], spec, bad_groups)
    return values


def _find_children_by_prefix(element: Element, prefix: str) -> list[Element]:
    """Return the first child whose tag starts with ``prefix``, plus any siblings with the same tag."""
    matches = (
        [child for child in element if child.tag.startswith(prefix)]
        if prefix
        else element[:]
    )
    return (
        [child for child in matches if child.tag == matches[0].tag]
        if len(matches) > 1
        else matches
    )


def _serialize_group(element: Element) -> str:
    """Serialize a group found in place of a text value as ``{name=text, ...}``."""
    return (
        "{"
        + ", ".join(
            f"{child.tag}={''.join(child.itertext()).strip()}" for child in element
        )
        + "}"
    )


def _is_group(element: Element) -> bool:
    return len(element) > 0 or bool(element.keys())


def _is_empty(element: Element) -> bool:
    return not (element.text or "").strip() and not _is_group(element)
