"""Tests that XML results match a standards-conforming parser, regardless of the parser used.

All malformed and malicious files here are synthetic test data.
"""

from __future__ import annotations

import time
from random import Random

from pyspark.sql import functions as F

from sparkledger.plans.countries import files
from sparkledger.sources import xml_documents
from sparkledger.sources.catalog import LANDED_FILES, REQUESTS
from sparkledger.sources.xml_documents import parse_xml, shape
from sparkledger.storage.outputs import Output
from tests.support import (
    START,
    assert_same_rows,
    collect_sorted_column,
    collect_sorted_rows,
    write_table,
)
from tests.test_countries import extract_code_and_name, find_first_beans, list_entries

XML_WITH_SCHEMA_HINT = """<beans xmlns="http://schema.example/beans"
       xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"
       xsi:schemaLocation="http://schema.example/beans
       https://schema.example/beans.xsd">{}</beans>
"""

# Fragments that the fuzz test inserts into well-formed documents.
XML_FRAGMENTS = [
    *"<>/\"'&=: \t\r\n\f\x00\x01\x85\xa0\u2028\ufeff\ufffeé😀",
    *[
        "&amp;",
        "&#10;",
        "&#0;",
        "&#xD800;",
        "&#x1F600;",
        "&n;",
        "&entry;",
        "%p;",
        "]]>",
        "--",
    ],
    *[
        "<!-- x -->",
        "<!-- </beans> -->",
        "<![CDATA[<bean>]]>",
        "<?pi x?>",
        '<?xml version="1.0"?>',
    ],
    *[
        "<bean/>",
        "<bean>",
        "</bean>",
        "</beans>",
        "<beans/>",
        "<b:bean/>",
        "<list/>",
        "text",
    ],
    *[
        "<property/>",
        "<property>text</property>",
        "<x><bean id='country'/></x>",
        "<é/>",
        "<😀/>",
    ],
    *[
        ' b:id="x"',
        ' xmlns:b="u"',
        ' xmlns:b=""',
        ' xmlns="a}b"',
        ' id="country"',
        ' xsi:nil="1"',
    ],
    *[
        ' xmlns="http://www.w3.org/2000/xmlns/"',
        ' xml:lang="en"',
        ' 😀="1"',
        "<!DOCTYPE beans>",
    ],
]


def make_entry_bean(code: str, name: str, attributes: str = "") -> str:
    properties = (
        f'<property name="code" value="{code}"/><property name="name" value="{name}"/>'
    )
    return f"<bean{attributes}>{properties}</bean>"


def make_country_bean(name: str = "India") -> str:
    return make_entry_bean("IN", name, ' id="country"')


def make_list_bean(entries: str, attributes: str = ' id="countryList"') -> str:
    return f"<bean{attributes}><constructor-arg><list>{entries}</list></constructor-arg></bean>"


def make_xml_document(beans: str, declarations: str | None = None) -> str:
    doctype = "" if declarations is None else f"<!DOCTYPE beans [{declarations}]>"
    return f"{doctype}<beans>{beans}</beans>"


def make_nested_entities(depth: int, value: str) -> str:
    declarations = "".join(f'<!ENTITY e{n} "&e{n + 1};">' for n in range(depth))
    return f'{declarations}<!ENTITY e{depth} "{value}">'


def write_landed_files(input_dir, documents: list[str | None], *feeds: str) -> str:
    feed_documents = enumerate((feed, text) for feed in feeds for text in documents)
    rows = [(n, feed, f"{n}.xml", START, text) for n, (feed, text) in feed_documents]
    return write_table(input_dir, LANDED_FILES, rows)


def test_dtd_is_syntax_checked_and_applied(spark, tmp_path):
    unreadable = ("unreadable", None)
    india = ("ok", "India")
    cases = {
        make_xml_document(make_country_bean(), "this is junk"): unreadable,
        make_xml_document(make_country_bean(), "<!ENTITY n>"): unreadable,
        make_xml_document(make_country_bean("&n;"), '<!ENTITY n "a < b">'): unreadable,
        make_xml_document(
            make_country_bean("&e0;"), make_nested_entities(25, "India")
        ): india,
        make_xml_document(
            make_country_bean("&e0;"), make_nested_entities(2000, "India")
        ): india,
        make_xml_document(
            make_entry_bean("IN", "India"), '<!ATTLIST bean id CDATA "country">'
        ): india,
        make_xml_document(
            make_entry_bean("IN", "India", ' id=" country "'),
            "<!ATTLIST bean id ID #IMPLIED>",
        ): india,
        make_xml_document(make_entry_bean("IN", "India", ' id=" country "'), ""): (
            "no_record",
            None,
        ),
        '<!DOCTYPE beans SYSTEM "https://schema.example/beans.dtd">'
        + make_xml_document(make_country_bean()): india,
        '<?xml version="1.0" encoding="ISO-8859-1"?>'
        + make_xml_document(make_country_bean("Côte")): ("ok", "Côte"),
        f"<!-- <!DOCTYPE beans [junk]> -->{make_xml_document(make_country_bean())}": india,
        make_xml_document(f"<!DOCTYPE beans>{make_country_bean()}"): unreadable,
    }
    result_df = files.country_record_job(
        spark, write_landed_files(tmp_path, list(cases), "country_record")
    )
    actual = collect_sorted_rows(result_df, "file_id", "status", "country_name")
    assert [row[1:] for row in actual] == list(cases.values())


def test_parses_deep_nesting_many_attributes_and_long_values(spark, tmp_path):
    long_name = "x" * 2_000_000
    attributes = "".join(f' a{n}="1"' for n in range(20_000))
    documents = [
        make_xml_document("<a>" * 50_000 + "</a>" * 50_000 + make_country_bean()),
        make_xml_document(f"<a{attributes}/>{make_country_bean()}"),
        make_xml_document(make_country_bean(long_name)),
    ]
    result_df = files.read_country_records(
        spark, write_landed_files(tmp_path, documents, "country_record"), strict=True
    )
    assert collect_sorted_column(result_df, "country_name") == [
        "India",
        "India",
        long_name,
    ]


def test_external_entities_are_never_fetched(spark, tmp_path):
    (tmp_path / "bean.xml").write_text(make_country_bean("fetched"))
    (tmp_path / "beans.dtd").write_text('<!ATTLIST bean id CDATA "country">')
    bean_uri = (tmp_path / "bean.xml").as_uri()
    dtd_uri = (tmp_path / "beans.dtd").as_uri()
    documents = [
        make_xml_document("&bean;", f'<!ENTITY bean SYSTEM "{bean_uri}">'),
        make_xml_document(
            make_entry_bean("IN", "fetched"),
            f'<!ENTITY % more SYSTEM "{dtd_uri}"> %more;',
        ),
        f'<!DOCTYPE beans SYSTEM "{dtd_uri}">'
        + make_xml_document(make_entry_bean("IN", "fetched")),
    ]
    assert files.read_country_records(
        spark, write_landed_files(tmp_path, documents, "country_record")
    ).isEmpty()


def test_lookup_expands_internal_entities_and_skips_malformed_files(
    spark, tmp_path, output
):
    declarations = f"""
        <!ATTLIST bean id CDATA "countryList">
        <!ENTITY japan '{make_entry_bean("JP", "Japan")}'>
        {make_nested_entities(25, "C&#244;te d'Ivoire")}"""
    documents = [
        make_xml_document(
            make_list_bean(
                make_entry_bean("JP", "Wrong") + make_entry_bean("US", "Wrong")
            ),
            "<!ENTITY n>",
        ),
        make_xml_document(
            make_list_bean(make_entry_bean("ci", "&e0;") + "&japan;", attributes=""),
            declarations,
        ),
        make_xml_document(
            make_list_bean(
                make_entry_bean("jp", "Later") + make_entry_bean("DE", "Germany")
            )
        ),
        None,
    ]
    inputs = write_landed_files(tmp_path, documents, "country_list")
    paths = enumerate(f"/countries/{code}" for code in ("jp", "CI", "de", "US"))
    write_table(
        tmp_path, REQUESTS, [{"request_id": n, "request_path": p} for n, p in paths]
    )
    expected = [
        (0, "jp", True, "JP", "Japan"),
        (1, "CI", True, "ci", "Côte d'Ivoire"),
        (2, "de", True, "DE", "Germany"),
        (3, "US", False, None, None),
    ]
    assert collect_sorted_rows(files.country_answers(spark, inputs)) == expected
    assert (
        collect_sorted_rows(files.country_lookup_job(spark, inputs, output)) == expected
    )
    assert collect_sorted_rows(
        Output(spark, output).read("unreadable_files"), "file_id", "problem"
    ) == [
        (0, "syntax error: line 1, column 27"),
        (3, "no element found: line 1, column 0"),
    ]


def test_parse_time_with_many_entities_is_comparable_to_plain_file(spark, tmp_path):
    indices = range(10_000)
    declarations = "".join(f'<!ENTITY n{n} "Name {n}">' for n in indices)
    plain_xml = make_xml_document(
        make_list_bean("".join(make_entry_bean(str(n), f"Name {n}") for n in indices))
    )
    entity_xml = make_xml_document(
        make_list_bean("".join(make_entry_bean(str(n), f"&n{n};") for n in indices)),
        declarations,
    )
    durations, results = [], []
    for i, text in enumerate([plain_xml.ljust(len(entity_xml)), entity_xml]):
        inputs = write_landed_files(tmp_path / str(i), [text], "country_list")
        start_time = time.perf_counter()
        results.append(
            collect_sorted_rows(
                files.read_country_list_entries(spark, inputs, strict=True)
            )
        )
        durations.append(time.perf_counter() - start_time)
    assert (
        results[0] == results[1] == [(0, n + 1, str(n), f"Name {n}") for n in indices]
    )
    assert durations[1] < 3 * durations[0] + 3


def test_parse_time_is_linear_in_list_length(spark):
    def measure_parse_seconds(num_entries: int) -> float:
        xml_col = F.concat(
            F.lit("<beans>"), F.repeat(F.lit("<bean/>"), num_entries), F.lit("</beans>")
        )
        parsed_df = parse_xml(
            spark.range(1).select(xml_col.alias("file_text")), shape(bean=shape("id"))
        )
        start_time = time.perf_counter()
        assert parsed_df.select(F.size("root.bean")).collect() == [(num_entries,)]
        return time.perf_counter() - start_time

    baseline_seconds = measure_parse_seconds(10_000)
    assert measure_parse_seconds(400_000) < baseline_seconds + 10


def test_long_and_short_files_produce_same_records(spark, tmp_path):
    other_bean = make_list_bean(make_entry_bean("XX", "Elsewhere"), ' id="other"')
    short_xml = XML_WITH_SCHEMA_HINT.format(
        other_bean + make_list_bean(make_entry_bean("IN", " A &amp; B") + "<bean/><x/>")
    )
    long_xml = short_xml.ljust(xml_documents.SHORT_FILE_BYTES + 1)
    inputs = write_landed_files(tmp_path, [short_xml, long_xml], "country_list")
    entries = [(1, "IN", " A & B"), (2, None, None)]
    expected = [(file_id, *entry) for file_id in (0, 1) for entry in entries]
    assert_same_rows(
        collect_sorted_rows(
            files.read_country_list_entries(spark, inputs, strict=True)
        ),
        expected,
    )


def test_default_attribute_amplification_is_limited(spark):
    def make_xml_with_default_id(id_length: int, num_beans: int) -> str:
        return make_xml_document(
            "<bean/>" * num_beans, f'<!ATTLIST bean id CDATA "{"x" * id_length}">'
        )

    # These documents expand 500x to 8 MB, 10x to 10 MB, and from under 2 MB to 100 GB.
    documents = [
        make_xml_with_default_id(10_000, 800),
        make_xml_with_default_id(70, 150_000),
        make_xml_with_default_id(1_000_000, 100_000),
    ]
    documents_df = spark.createDataFrame(
        enumerate(documents), "file_id int, file_text string"
    )
    parsed_df = parse_xml(documents_df, shape(bean=shape("id")))
    assert collect_sorted_rows(
        parsed_df.select("file_id", F.array_size("root.bean"), "problem")
    ) == [
        (0, 800, None),
        (1, 150_000, None),
        (2, None, "limit on input amplification (from attributes) breached"),
    ]


def test_plain_files_bypass_python_parser(spark, monkeypatch):
    def parser_stub(content, root):
        return F.struct(F.lit(None).cast(root).alias("root"), content.alias("problem"))

    plain_documents = [
        make_xml_document(make_country_bean()),
        XML_WITH_SCHEMA_HINT.format(make_country_bean("Côte &amp; Co: 1")),
        f'<?xml version="1.0" encoding="UTF-8"?>\n<!-- a -->\n{make_xml_document("<!-- b -->")}\n',
    ]
    fallback_documents = [
        make_xml_document(make_country_bean(), ""),
        make_xml_document(make_country_bean())[:-1],
        make_xml_document("<bean>"),
    ]
    documents_df = spark.createDataFrame(
        [(text,) for text in plain_documents + fallback_documents], "file_text string"
    )
    monkeypatch.setattr(xml_documents, "_parse_conformingly", parser_stub)
    fallback_df = parse_xml(documents_df, shape(bean=shape("id"))).filter(
        F.col("problem").isNotNull()
    )
    assert collect_sorted_column(fallback_df, "problem") == sorted(
        text.encode() for text in fallback_documents
    )


def test_invalid_utf8_makes_file_unreadable(spark):
    binary_df = spark.createDataFrame(
        [(b'<beans id="\xff"></beans>',)], "content binary"
    )
    documents_df = binary_df.select(F.col("content").cast("string").alias("file_text"))
    [(root, error)] = collect_sorted_rows(parse_xml(documents_df, shape("id")))
    assert root is None and "invalid token" in error


def test_fuzzed_file_results_match_python_parser(spark, tmp_path):
    rng = Random(0)
    beans = make_country_bean(" A\n&lt;") + make_list_bean(
        make_entry_bean("US", "") + make_entry_bean("DE", "&#233;")
    )
    declarations = (
        f"""<!ENTITY n "x"><!ENTITY entry '{make_entry_bean("JP", "&n;")}'>"""
    )
    seed_documents = [
        make_xml_document(beans),
        make_xml_document(beans, declarations),
        f'<?xml version="1.0"?><!-- note -->{XML_WITH_SCHEMA_HINT.format(beans)}',
    ]

    def mutate(text: str) -> str:
        for _ in range(rng.choice([1, 1, 2])):
            boundaries = [
                pos + offset
                for pos, c in enumerate(text)
                if c in '>"'
                for offset in (0, 1)
            ]
            pos = rng.choice(boundaries if rng.random() < 0.8 else range(len(text)))
            text = (
                text[:pos]
                + rng.choice(XML_FRAGMENTS)
                + text[pos + rng.choice([0, 0, 0, 1]) :]
            )
        return text

    documents = [mutate(rng.choice(seed_documents)) for _ in range(6000)]
    inputs = write_landed_files(tmp_path, documents, "country_record", "country_list")
    expected = [
        (
            (file_id, "ok", *extract_code_and_name(matches[0]))
            if matches
            else (file_id, "unreadable" if matches is None else "no_record", None, None)
        )
        for file_id, matches in find_first_beans(
            inputs, "country_record", "country"
        ).items()
    ]
    assert 1000 < sum(row[1] == "ok" for row in expected) < 5000
    assert_same_rows(
        collect_sorted_rows(files.country_record_job(spark, inputs).drop("line")),
        expected,
    )
    assert_same_rows(
        collect_sorted_rows(files.read_country_list_entries(spark, inputs)),
        list_entries(inputs),
    )
