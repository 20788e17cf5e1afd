"""Tests for the usage documented in the package README."""

import re
from importlib.resources import files

import pytest

from churnmill.llm.__main__ import main
from tests.helpers import collect_tuples
from tests.llm.samples import documents, generate_text


@pytest.fixture
def corpus(spark, tmp_path):
    documents(spark, [generate_text(1, 30), "too short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


@pytest.mark.usefixtures("tokenizer_dir")
def test_readme_example_runs(spark, corpus):
    readme = (files("churnmill.llm") / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "corpus": corpus})


def test_cli_writes_job_output(spark, corpus):
    main(["quality_verdicts", corpus, f"{corpus}/verdicts"])
    assert collect_tuples(
        spark.read.parquet(f"{corpus}/verdicts"), "doc_id", "kept"
    ) == [(0, True), (1, False)]
