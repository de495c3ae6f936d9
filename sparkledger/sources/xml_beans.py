"""Parse XML files whose root contains `bean` elements with name/value properties.

::

    <beans>
      <bean id="one"><property name="code" value="IN"/></bean>
      <bean id="many"><constructor-arg><list> <bean>...</bean> </list></constructor-arg></bean>
    </beans>
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.sources.xml_documents import parse_xml, shape

_PATH_TO_ENTRIES = ("constructor-arg", "list", "bean")


def parse_bean(
    files_df: DataFrame, bean_id: str, fields: Mapping[str, str]
) -> DataFrame:
    """Replace `file_text` with `records`, holding the first top-level bean with `bean_id`, if any.

    `fields` maps column names to property names. Missing properties are null, and duplicate
    properties use the first value. For a malformed file, `records` is null and `problem` contains
    the parse error with its line and column.
    """
    return _parse(files_df, bean_id, fields, path=())


def parse_bean_list(
    files_df: DataFrame, bean_id: str, fields: Mapping[str, str]
) -> DataFrame:
    """Like `parse_bean`, but return the bean's list entries as the records, in document order."""
    return _parse(files_df, bean_id, fields, _PATH_TO_ENTRIES)


def _parse(
    files_df: DataFrame, bean_id: str, fields: Mapping[str, str], path: Sequence[str]
) -> DataFrame:
    """Extract records from the elements at `path`, relative to the bean with `bean_id`."""
    children = {"property": shape("name", "value")}
    for name in reversed(path):
        children = {name: shape(**children)}
    parsed_df = parse_xml(files_df, shape(bean=shape("id", **children)))

    beans = F.coalesce(F.col("root.bean"), F.array())
    elements = F.slice(F.filter(beans, lambda bean: bean["@id"] == bean_id), 1, 1)
    for name in path:
        elements = F.flatten(F.array_compact(elements[name]))

    def build_record(bean: Column) -> Column:
        return F.struct(
            *[_property(bean, name).alias(column) for column, name in fields.items()]
        )

    records = F.when(F.col("root").isNotNull(), F.transform(elements, build_record))
    return parsed_df.withColumn("records", records).drop("root")


def _property(bean: Column, name: str) -> Column:
    return F.get(F.filter(bean["property"], lambda entry: entry["@name"] == name), 0)[
        "@value"
    ]
