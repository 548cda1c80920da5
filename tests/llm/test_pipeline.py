"""The email address in these tests is synthetic."""

import re
from collections import Counter

import corpus_pipeline
from shiftledger.llm import bpe, queries
from shiftledger.sources.tables import write_table
from tests.llm.support import (
    generate_text,
    with_conflicting_columns,
    mask_disclosing_terms,
)
from tests.support.frames import make_df, collect_sorted
from tests.support.plans import UNSCALABLE_OPERATORS, recorded_plans

DOCUMENTS_SCHEMA = {
    "doc_id": "BIGINT",
    "text": "STRING",
    "lang": "STRING",
    "source": "STRING",
    "n_chars": "BIGINT",
}


def corpus(spark):
    texts = {i: generate_text(i, 80) for i in range(12)}
    texts |= {
        20: None,
        21: "",
        22: "spam and eggs " * 40,
        23: texts[0],
        24: f"{texts[1]} edited",
    }
    texts |= {
        25: f"{generate_text(25, 70)} write to someone@example.org",
        26: generate_text(26, 30_000),
    }
    rows = [
        (i, text, None, ["a", "b", None][i % 3], text and len(text) or 0)
        for i, text in texts.items()
    ]
    return make_df(
        spark,
        [*rows, rows[2], (None, generate_text(99, 80), "en", "a", None)],
        **DOCUMENTS_SCHEMA,
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    docs_df = with_conflicting_columns(
        corpus(spark), "kept", "row", "size", "spans", "ids"
    )
    stage_outputs = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        with recorded_plans() as plans:
            stage_outputs[name] = docs_df = write_table(
                stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
            )
        assert not UNSCALABLE_OPERATORS.search("".join(plans))
        assert bool(re.search("Python|Pandas|Arrow", "".join(plans))) == (
            name not in ("personal_data", "source_mix")
        )

    def count_doc_ids(name):
        return Counter(
            doc_id for (doc_id,) in collect_sorted(stage_outputs[name], "doc_id")
        )

    assert count_doc_ids("quality_rules") == Counter(
        [*range(12), 2, 23, 24, 25, 26, None]
    )
    assert (
        count_doc_ids("jaccard_join")
        == count_doc_ids("personal_data")
        == Counter([*range(12), 25, 26])
    )
    texts = [text for (text,) in collect_sorted(stage_outputs["jaccard_join"], "text")]
    masked = (
        mask_disclosing_terms(
            f"{generate_text(25, 70)} write to ", ["someone@example.org"], texts
        )
        + "[EMAIL]"
    )
    changed_df = stage_outputs["personal_data"].exceptAll(stage_outputs["jaccard_join"])
    assert collect_sorted(changed_df, "doc_id", "text", "n_chars") == [
        (25, masked, len(masked))
    ]

    word_count_expr = "sum(regexp_count(text, '[^ ]+'))"
    assert collect_sorted(
        stage_outputs["source_mix"], word_count_expr
    ) == collect_sorted(
        stage_outputs["personal_data"], f"bigint(1.5 * {word_count_expr})"
    )
    assert (
        count_doc_ids("source_mix")[25] == 2
        and max(count_doc_ids("source_mix").values()) == 2
    )
    decoded_df = bpe.decode(stage_outputs["bpe_encoding"], queries.multilingual_ranks())
    assert collect_sorted(decoded_df, "doc_id", "string(decoded)") == collect_sorted(
        stage_outputs["source_mix"], "doc_id", "text"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.isEmpty()
