"""Parse whole XML files into a declared schema, with standards-compliant well-formedness checks.

Spark's `from_xml` is fast but designed for fragments: it ignores DTDs, namespaces and anything
after the root's end tag. It is therefore used only for simple files where none of that matters,
and only for small ones, because its runtime is quadratic in the length of a list.
All other files, and any that Spark rejects, fall back to the standard library parser, which expands
entities in a single pass, applies default attributes, resolves prefixes and reports parse errors.
The fallback builds no element tree; it keeps only the fields in the schema.

Neither parser fetches external entities or DTDs. A file is rejected as an XML bomb if entities or
default attributes expand it to more than 8 MiB and more than 100 times its original size.
"""

from __future__ import annotations

import sys
from io import BytesIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTRIBUTE_PREFIX = "@"

# Maximum file size for Spark's parser. This threshold does not affect results.
SHORT_FILE_BYTES = 1 << 17

# The standard library's entity expansion limits, reused for default attributes, where it has none.
MIN_EXPANSION_LIMIT_BYTES = 8 << 20
MAX_EXPANSION_RATIO = 100

_EMPTY_SCHEMA = StructType()
_CORRUPT_RECORD_FIELD = StructField("#corrupt", StringType())
_OPTIONS = {
    "attributePrefix": ATTRIBUTE_PREFIX,
    "valueTag": "#text",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}

# These patterns only select the parser. A simple file matches the first and not the second.
_SIMPLE_XML_PATTERN = r"""(?sx)
    \A (?: <\?xml \ version="1\.0" (?: \ encoding="(?i:utf-8)" )? \?> )?
    (?: [\ \t\r\n] | <!-- (?>.*?-->) )*+
    <([\w.-]++) (?: [^>"'/] | "[^"]*+" | '[^']*+' )*+ >       # the root's start tag,
    (?: [^<]++ | <!-- | <(?!/\1[\s>]) /?[\w.-]++ [\s/>] )*+  # only tags and comments inside it,
    </\1> [\ \t\r\n]*+ \z                                     # and its first end tag at the end
"""
_UNSUPPORTED_XML_PATTERN = r"""(?x)
    \s [\w.-]*+ [^\w\s=<>"'.-] [^\s=<>"']*+ \s*+ =              # a prefixed or non-ASCII attribute
    | xmlns \s*+ = (?! "(?!http://www\.w3\.org/) [\w:/.-]*+" )  # a reserved or unusual namespace
    | [\uFFFE\uFFFF]                                            # what XML bans, but Spark lets by
"""

# The root's `xsi:schemaLocation` attribute is prefixed, but harmless and very common.
_SCHEMA_HINT = (
    r'\sxmlns:xsi="http://www\.w3\.org/2001/XMLSchema-instance"\s++xsi:schemaLocation='
)


def shape(*attributes: str, **children: StructType) -> StructType:
    """Build an element's schema, with attributes as `@name` and children by their local name."""
    return StructType(
        [StructField(ATTRIBUTE_PREFIX + name, StringType()) for name in attributes]
        + [StructField(name, ArrayType(child)) for name, child in children.items()]
    )


def parse_xml(files_df: DataFrame, root: StructType) -> DataFrame:
    """Replace `file_text` with `root`, parsed using a schema from `shape`, and `problem`.

    Missing attributes and children are null. Null or malformed files get a null `root` and an
    error message in `problem`. Each file is read once; small, simple files stay in the JVM.
    """
    text = F.col("file_text")
    native_result = F.col("_quick")
    schema = StructType([*root, _CORRUPT_RECORD_FIELD])
    use_native = (F.octet_length(text) <= SHORT_FILE_BYTES) & is_simple_xml(text)
    native_df = files_df.withColumn(
        "_quick", F.when(use_native, F.from_xml(text, schema, _OPTIONS))
    )

    native_succeeded = (
        native_result.isNotNull() & native_result[_CORRUPT_RECORD_FIELD.name].isNull()
    )
    fallback_content = F.when(
        ~native_succeeded, F.coalesce(text, F.lit("")).cast("binary")
    )
    parsed_df = native_df.withColumn(
        "_thorough", _parse_conformingly(fallback_content, root)
    )
    native_root = F.struct(*[native_result[name].alias(name) for name in root.names])
    return parsed_df.withColumns(
        {
            "root": F.when(native_succeeded, native_root).otherwise(
                F.col("_thorough.root")
            ),
            "problem": F.col("_thorough.problem"),
        }
    ).drop("file_text", "_quick", "_thorough")


def is_simple_xml(text: Column) -> Column:
    """Check whether a file is simple enough to trust a successful parse by Spark."""
    normalized_text = F.regexp_replace(text, _SCHEMA_HINT, " schemaLocation=")
    return (
        text.rlike(_SIMPLE_XML_PATTERN)
        & ~normalized_text.rlike(_UNSUPPORTED_XML_PATTERN)
        & F.is_valid_utf8(text)
    )


def _parse_conformingly(content: Column, root: StructType) -> Column:
    """Parse UTF-8 bytes into a struct of `root` and `problem`. Null input returns null."""
    result_schema = StructType(
        [StructField("root", root), StructField("problem", StringType())]
    )
    arrow_schema = to_arrow_type(result_schema)

    def parse_document(content: bytes) -> dict:
        target = _SchemaParserTarget(
            root, max(MIN_EXPANSION_LIMIT_BYTES, MAX_EXPANSION_RATIO * len(content))
        )
        parser = ElementTree.XMLParser(target=target, encoding="utf-8")
        try:
            ElementTree.parse(BytesIO(content), parser)
        except ElementTree.ParseError as error:
            return {"problem": str(error)}
        return {"root": target.root}

    def parse_batch(contents: pa.Array) -> pa.Array:
        results = [
            None if doc is None else parse_document(doc) for doc in contents.to_pylist()
        ]
        return pa.array(results, arrow_schema)

    # Mark the UDF nondeterministic so predicate pushdown does not parse the files a second time.
    return F.arrow_udf(parse_batch, result_schema).asNondeterministic()(content)


class _SchemaParserTarget:
    """A parser target that populates `root` and aborts once attributes exceed `size_limit`."""

    def __init__(self, schema: StructType, size_limit: int) -> None:
        self.root: dict = {}
        self._wanted, self._allowance = schema, size_limit
        self._open: list[tuple[dict, StructType]] = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        self._allowance -= len(attributes) + sum(map(len, attributes.values()))
        if self._allowance < 0:
            raise ElementTree.ParseError(
                "limit on input amplification (from attributes) breached"
            )
        values, schema = self._child(tag) if self._open else (self.root, self._wanted)
        for name in schema.names:
            if name.startswith(ATTRIBUTE_PREFIX):
                values[name] = attributes.get(name.removeprefix(ATTRIBUTE_PREFIX))
        self._open.append((values, schema))

    def end(self, tag: str) -> None:
        self._open.pop()

    def _child(self, tag: str) -> tuple[dict, StructType]:
        (parent, schema), name, values = self._open[-1], tag.rpartition("}")[2], {}
        if name not in schema.names:
            return values, _EMPTY_SCHEMA
        parent.setdefault(name, []).append(values)
        return values, schema[name].dataType.elementType
