"""Streaming jobs keep every input row exactly once across restarts."""

import tempfile
from collections import Counter


from retentio.plans import flow
from retentio.streaming import transactions as st


def split_extract(spark, tables_dir, parts):
    """Copy the transaction extract into a fresh folder as several files."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    src = spark.read.parquet(f"{tables_dir}/transaction_extract.parquet")
    src.repartition(parts).write.mode("overwrite").parquet(f"{folder}/all")
    return folder, src


def test_silver_stream_restarts_without_loss_or_repeats(spark, sf001):
    folder, src = split_extract(spark, sf001, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for _ in range(3):
        stream = st.read_stream(spark, f"{folder}/all", max_files_per_trigger=1)
        st.stream_to_silver(stream, f"{out}/silver", f"{out}/ckpt").awaitTermination()
    got = Counter(tuple(r) for r in st.read_silver_output(spark, f"{out}/silver").collect())
    want = Counter(tuple(r) for r in st.silver_rows(src).collect())
    assert got == want


def test_running_totals_equal_batch_totals(spark, sf001):
    folder, src = split_extract(spark, sf001, 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for _ in range(2):
        stream = st.read_stream(spark, f"{folder}/all", max_files_per_trigger=1)
        st.stream_customer_metrics(stream, flow.rfv.REFERENCE_DATE, f"{out}/t", f"{out}/ckpt").awaitTermination()
    got = Counter(tuple(r) for r in st.read_customer_metrics(spark, f"{out}/t").collect())
    want = Counter(tuple(r) for r in flow.rfv.metrics_total(flow.silver_transaction_rows(spark, sf001)).collect())
    assert got == want


def test_a_single_file_and_a_folder_stream_alike(spark, sf001):
    folder, src = split_extract(spark, sf001, 3)
    for path in (f"{sf001}/transaction_extract.parquet", f"{folder}/all"):
        out = tempfile.mkdtemp(prefix="stream-out-")
        st.stream_to_silver(st.read_stream(spark, path), f"{out}/silver", f"{out}/ckpt").awaitTermination()
        assert st.read_silver_output(spark, f"{out}/silver").count() == st.silver_rows(src).count()
