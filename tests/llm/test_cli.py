from orderloom.llm.cli import main


def test_writes_job_output_to_target(spark, small_dir, tmp_path):
    main(["document_shards", small_dir, "--target", f"{tmp_path}/shards"])
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == documents.count()
