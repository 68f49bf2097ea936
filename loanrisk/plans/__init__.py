"""Runnable jobs and reports: each takes a SparkSession and the input data folder.

A data folder holds the raw input tables (see ``loanrisk.sources.tables``).
Jobs that store layers, models or checkpoints write under the session's shared
storage folder (``loanrisk.session.storage_root``), one fresh folder per run.
"""
