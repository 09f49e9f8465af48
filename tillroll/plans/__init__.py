"""Runnable jobs of ``(spark, data_dir)``: read the raw tables, run the analyses.

Each public function is one named job. Most return a lazy DataFrame; the
end-to-end jobs also write their side results as tables in a run folder below
the shared work folder (``spark.checkpoint.dir``) before returning.
"""
