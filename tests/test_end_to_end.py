"""End-to-end tests from raw invoice lines to forecasts, as a single call and as individual CLI jobs."""

import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle

from shelfcast.cli import main
from shelfcast.queries.cleaning import CLEAN_DAILY_SALES_SQL
from tests.comparison import rows_of


def load_letter_counter():
    """Return a letter-counting stub for a pretrained sentence encoder."""
    return lambda texts: np.array(
        [[1, text.count("u"), text.count("j")] for text in texts]
    )


def test_cli_ingests_and_cleans_csv_files_and_clusters_external_vectors(
    spark, out_dir, tmp_path
):
    # The malformed record is synthetic test data.
    files = {
        "first.csv": "1,A,MUG,2,2023-11-30 10:00:00,1.5,,Home\n2,A,MUG,9,2023-12-01 10:00:00,1.5,,Home\nbroken\n",
        "second.csv": "2,a,MUG,3,2023-12-01 10:00:00,2.5,,Home\n3,B,JUG,4,2023-12-02 10:00:00,,,Home\n",
        "vectors.csv": 'Code,Text,0,1\nA,"mug, red",1,0\nB,jug,0,1\nC,cup,0,1\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    first_csv, second_csv, vectors_csv = (str(tmp_path / name) for name in files)
    min_history_args = ["--min-sale-days", "1", "--min-age-days", "0"]
    rerun_dir = str(tmp_path / "again")
    for _ in range(2):
        main(
            [
                "ingest",
                out_dir,
                first_csv,
                second_csv,
                "--overlap",
                "2023-12-01",
                "2023-12-01",
                *min_history_args,
            ]
        )
    main(["clean", rerun_dir, "--invoice-lines", f"{out_dir}/lines", *min_history_args])

    def read_rows(table_name, *columns, base_dir=out_dir):
        return rows_of(spark.read.parquet(f"{base_dir}/{table_name}"), *columns)

    assert read_rows("daily_sales", "stock_code", "quantity", "price") == [
        ("A", 2, 1.5),
        ("A", 3, 2.5),
        ("B", 4, None),
    ]
    assert read_rows("daily_sales", base_dir=rerun_dir) == read_rows("daily_sales")
    assert read_rows("ingest_report") == [
        ("kept", 3),
        ("overlap", 1),
        ("quarantined", 1),
    ]

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    main(["embed", out_dir, "--encoder", f"{__name__}:load_letter_counter"])
    assert read_rows("text_vectors", "size(embedding)") == [(3,), (3,)]
    for command in ("cluster", "review"):
        main(
            [
                command,
                out_dir,
                "--vectors",
                vectors_csv,
                vectors_csv,
                "--vector-size",
                "2",
            ]
        )
    assert read_rows("labels", "count(*)", "count(DISTINCT label_10_10)") == [(3, 2)]
    assert (
        read_rows("review_maps", "description", "cluster_size")
        == [("jug", 1)] * 4 + [("mug", 1)] * 4
    )
