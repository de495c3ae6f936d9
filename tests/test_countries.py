"""Tests for the country XML jobs, using ElementTree as the reference, and the country report."""

from __future__ import annotations

import json
import re
from collections import Counter
from xml.etree import ElementTree

import pytest

from sparkledger.plans.countries import files
from sparkledger.plans.countries.report import country_report_job
from sparkledger.sources.catalog import COUNTRIES, LANDED_FILES
from sparkledger.storage.outputs import Output
from tests.support import (
    START,
    assert_same_rows,
    collect_sorted_column,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    read_published_text,
    write_table,
)


@pytest.fixture(params=["awkward", "sf0.01"])
def inputs(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_data_folder(request.param)


def find_first_beans(inputs: str, feed: str, bean_id: str) -> dict[int, list | None]:
    """Map each file ID to a list holding its first matching bean, if any, or None if unreadable."""
    beans_by_file = {}
    query = f"SELECT file_id, file_text FROM landed_files WHERE feed = '{feed}' ORDER BY file_id"
    for file_id, text in run_sql(query, inputs)[1]:
        try:
            root = ElementTree.fromstring(text or "")
            beans_by_file[file_id] = root.findall(f"{{*}}bean[@id='{bean_id}']")[:1]
        except ElementTree.ParseError:
            beans_by_file[file_id] = None
    return beans_by_file


def extract_code_and_name(bean: ElementTree.Element) -> tuple[str | None, str | None]:
    properties = {
        p.get("name"): p.get("value") for p in reversed(bean.findall("{*}property"))
    }
    return properties.get("code"), properties.get("name")


def list_entries(inputs: str) -> list[tuple]:
    return [
        (file_id, pos, *extract_code_and_name(entry))
        for file_id, beans in find_first_beans(
            inputs, "country_list", "countryList"
        ).items()
        for bean in beans or []
        for pos, entry in enumerate(
            bean.findall("{*}constructor-arg/{*}list/{*}bean"), start=1
        )
    ]


def test_country_records_match_reference(spark, inputs, output):
    records, problem_files = [], []
    for file_id, beans in find_first_beans(inputs, "country_record", "country").items():
        if beans:
            records.append((file_id, *extract_code_and_name(beans[0])))
        else:
            problem_files.append(
                (file_id, "unreadable" if beans is None else "no_record")
            )

    def format_line(code: str | None, name: str | None) -> str:
        code, name = ["null" if value is None else value for value in (code, name)]
        return f"Country: Country{{name='{name}', code='{code}'}}"

    expected = [
        (key, "ok", code, name, format_line(code, name)) for key, code, name in records
    ]
    expected += [(*problem_file, None, None, None) for problem_file in problem_files]
    assert_same_rows(
        collect_sorted_rows(files.country_record_job(spark, inputs, output)), expected
    )
    assert_same_rows(
        collect_sorted_rows(files.read_country_records(spark, inputs)), records
    )

    release = Output(spark, output).latest()
    documents = map(json.loads, read_published_text(release, "records").splitlines())
    assert_same_rows([(d["file_id"], d["code"], d["name"]) for d in documents], records)
    assert collect_sorted_column(release.read("lines")) == sorted(
        format_line(*record[1:]) for record in records
    )
    assert (
        collect_sorted_rows(release.read("problem_files"), "file_id", "status")
        == problem_files
    )


def test_country_lists_match_reference(spark, inputs, output):
    entries = list_entries(inputs)
    expected = [
        (*entry[:2], row_number, *entry[2:])
        for row_number, entry in enumerate(entries, start=1)
    ]
    assert_same_rows(
        collect_sorted_rows(files.country_list_scan(spark, inputs, output)), expected
    )

    beans_by_file = find_first_beans(inputs, "country_list", "countryList")
    unreadable_ids = collect_sorted_column(
        Output(spark, output).read("unreadable_files"), "file_id"
    )
    assert unreadable_ids == [
        file_id for file_id in beans_by_file if beans_by_file[file_id] is None
    ]


@pytest.mark.parametrize("job", [files.country_lookup_job, files.country_answers])
def test_country_lookup_returns_first_case_insensitive_match(spark, inputs, job):
    entries = [entry[2:] for entry in list_entries(inputs) if entry[2] is not None]
    expected = []
    query = "SELECT DISTINCT request_id, request_path FROM api_requests"
    for request_id, path in run_sql(query, inputs)[1]:
        if path_match := re.fullmatch("/countries/([^/]+)", path):
            matches = [
                entry for entry in entries if entry[0].lower() == path_match[1].lower()
            ]
            expected.append(
                (
                    request_id,
                    path_match[1],
                    bool(matches),
                    *(matches or [(None, None)])[0],
                )
            )
    assert_same_rows(collect_sorted_rows(job(spark, inputs)), expected)


def test_reports_mismatches_between_xml_and_table(spark, inputs):
    table_rows = run_sql("SELECT lower(code), country_name FROM countries", inputs)[1]
    entries = [
        (code.lower(), name)
        for *_, code, name in list_entries(inputs)
        if code is not None
    ]
    xml_counts = Counter(code for code, _ in entries)
    table_codes = {code for code, _ in table_rows}
    unmatched = Counter(
        code for code, name in entries if name is None or (code, name) not in table_rows
    )

    def get_status(code: str) -> str:
        if code in xml_counts and code in table_codes:
            return "conflict" if unmatched[code] else "agree"
        return "xml_only" if code in xml_counts else "table_only"

    expected = [
        (code, xml_counts[code], unmatched[code], get_status(code))
        for code in {*xml_counts, *table_codes}
    ]
    assert_same_rows(
        collect_sorted_rows(files.country_source_mismatch(spark, inputs)), expected
    )


def test_reads_records_from_directory_with_custom_record_id(spark, tmp_path):
    bean = '<bean id="home"><property name="name" value="Côte"/></bean>'
    (tmp_path / "a.xml").write_text(
        f"<!DOCTYPE beans>\n<beans>{bean}</beans>", "utf-8-sig"
    )
    result_df = files.country_record_job(
        spark, {"country_record": str(tmp_path)}, record_id="home"
    )
    assert collect_sorted_column(result_df, "line") == [
        "Country: Country{name='Côte', code='null'}"
    ]


def test_xml_edge_cases_match_elementtree(spark, tmp_path, caplog):
    def build_xml(
        value: str = "India", dtd_subset: str | None = None, prefix: str = ""
    ) -> str:
        doctype = "" if dtd_subset is None else f"<!DOCTYPE beans [{dtd_subset}]>"
        bean = f'<{prefix}bean id="country"><{prefix}property name="name" value="{value}"/>'
        return (
            f'{doctype}<{prefix}beans xmlns:b="u">{bean}</{prefix}bean></{prefix}beans>'
        )

    # The malformed and malicious files below are synthetic test data.
    billion_laughs = "".join(
        f'<!ENTITY e{n} "{f"&e{n + 1};" * 10}">' for n in range(12)
    )
    documents = [
        build_xml("&n;", '<!ENTITY n "India"><!ENTITY n "Second">'),
        build_xml(
            "&a;!", "<!ENTITY b 'C&#244;te \"d\" ]> &amp;'><!ENTITY a '&b; &b;'>"
        ),
        build_xml("&n;", '<!-- <!ENTITY n "India"> -->'),
        build_xml("&n;", '<!ENTITY n SYSTEM "file:///etc/hostname">'),
        build_xml("&a;", '<!ENTITY a "&b;"><!ENTITY b "&a;">'),
        build_xml("&e0;", f'{billion_laughs}<!ENTITY e12 "ha">'),
        "<!DOCTYPE beans [<!ENTITY bean \"<bean id='country'/>\">]><beans>&bean;</beans>",
        build_xml() + "<!-- a -- b -->",
        build_xml() + '<?xml version="1.0"?>',
        '<?xml version="1.0"?>' + build_xml() + "<!-- a - b --><?xml-style a?>",
        build_xml(prefix="b:"),
        build_xml(prefix="undeclared:"),
        build_xml(prefix="b:").replace("</b:bean>", "</bean>"),
        build_xml().replace('id="country"', 'id="country" b:id="other"'),
    ]
    rows = [
        (n, "country_record", f"{n}.xml", START, text)
        for n, text in enumerate(documents)
    ]
    inputs = write_table(tmp_path, LANDED_FILES, rows)
    expected = [
        (
            (file_id, "ok", extract_code_and_name(beans[0])[1])
            if beans
            else (file_id, "unreadable", None)
        )
        for file_id, beans in find_first_beans(
            inputs, "country_record", "country"
        ).items()
    ]
    result_df = files.country_record_job(spark, inputs)
    assert (
        collect_sorted_rows(result_df, "file_id", "status", "country_name") == expected
    )
    assert files.read_country_records(spark, inputs).count() == 6
    assert "8 unreadable files" in caplog.text


def test_country_report_has_single_header_and_complete_blocks(spark, tmp_path, output):
    rows = [("BBB", "Bé & Co", 2**33, "", None), ("AAA", None, None, "Alpha", "Coin")]
    country_report_job(spark, write_table(tmp_path, COUNTRIES, rows), output)
    separator = "-" * 31
    assert read_published_text(Output(spark, output).latest(), "report") == (
        "Country Data : \n"
        "Country Code: AAA\nCountry Name: null\nPopulation: null\n"
        f"Capital: Alpha\nCurrency: Coin\n{separator}\n"
        "Country Code: BBB\nCountry Name: Bé & Co\nPopulation: 8589934592\n"
        f"Capital: \nCurrency: null\n{separator}\n"
    )
