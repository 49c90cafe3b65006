"""End-to-end job tests with nulls, duplicates, column name collisions and empty tables. All rows are synthetic."""

import re
from importlib.resources import files

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyproof.llm import corpus_jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows

JOBS = [
    corpus_jobs.judge_urls,
    corpus_jobs.apply_quality_rules,
    corpus_jobs.identify_languages,
    corpus_jobs.find_benchmark_leaks,
    corpus_jobs.score_quality,
    corpus_jobs.extract_main_text,
    corpus_jobs.encode_and_decode,
    corpus_jobs.count_tokens,
    corpus_jobs.group_near_duplicates,
    corpus_jobs.find_secrets,
]

pytestmark = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


def make_edge_case_tables():
    """Build tables that end with copies of their first row: unchanged, with each column null in turn, and all null."""
    texts = [*(generate_text(seed, 60) for seed in range(12)), *EDGE_CASE_TEXTS]
    tables = {
        "documents": [
            {
                "doc_id": i,
                "text": text,
                "lang": ["en", "de"][i % 2],
                "source": "web",
                "n_chars": 1,
            }
            for i, text in enumerate(texts)
        ],
        "pages": [
            {
                "page_id": i,
                "url": f"http://{i % 3}.example.com/de/",
                "html": f"<nav>Home</nav><p>{text}",
            }
            for i, text in enumerate(texts)
        ],
        "labels": [{"doc_id": i, "quality": int(i < 12)} for i in range(len(texts))],
        "benchmark": [{"item_id": 0, "text": texts[3]}],
    }
    for rows in tables.values():
        rows += [
            rows[0],
            *(rows[0] | {name: None} for name in rows[0]),
            dict.fromkeys(rows[0]),
        ]
    return {name: pa.Table.from_pylist(rows) for name, rows in tables.items()}


def find_internal_column_names():
    """Scan the operator and join source code for possible column names, excluding the optional ``answer`` input."""
    modules = [
        *files("tallyproof.llm").iterdir(),
        files("tallyproof.operators") / "skew.py",
    ]
    source = "".join(
        module.read_text(encoding="utf-8")
        for module in modules
        if module.name.endswith(".py")
    )
    names = set(re.findall(r'(?:"|AS )([a-z_][a-z_0-9]*)[" ]', source)) | {
        "_other_host",
        "_other_doc_id",
    }
    return sorted(names - {"answer"})


def write_folder(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def with_internal_columns(table):
    for name in find_internal_column_names():
        if name not in table.column_names:
            table = table.append_column(name.upper(), pa.repeat("clash", len(table)))
    return table


def test_conflicting_columns_do_not_change_edge_case_results(
    spark, tmp_path_factory, job
):
    baseline = make_edge_case_tables()
    conflicting = {
        name: with_internal_columns(table) for name, table in baseline.items()
    }
    expected, actual = (
        job(spark, write_folder(tmp_path_factory.mktemp("odd"), tables))
        for tables in (baseline, conflicting)
    )
    assert actual.dtypes == expected.dtypes and (expected_rows := expected.collect())
    assert_same_rows(actual.collect(), expected_rows)


def test_empty_tables_return_no_rows(spark, tmp_path, job):
    empty_tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables().items()
    }
    assert job(spark, write_folder(tmp_path, empty_tables)).collect() == []
