import subprocess
import sys

from pyspark import cloudpickle

from lotline.llm.near_dedup import DocumentSimilarity
from lotline.llm.storage import materialize_bucketed
from lotline.llm.toxicity import ToxicityModel


def test_task_code_unpickles_without_library_installed(folder):
    load_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'lotline' not in sys.modules"
    payload = cloudpickle.dumps([ToxicityModel, DocumentSimilarity()])
    subprocess.run(
        [sys.executable, "-c", load_script], input=payload, cwd=folder, check=True
    )


def test_bucketed_output_uses_zstd_compression(spark):
    files = materialize_bucketed(spark.range(10), "id").inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)
