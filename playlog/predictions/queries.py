"""Prediction jobs that read the tables in ``data_dir``.

Each writes its predictions and quality metrics to ``warehouse`` (a scratch one by default) and logs the metrics.
"""

from pyspark.sql import DataFrame, SparkSession

from playlog import settings
from playlog.models.facts import read_plays, read_staged, read_visits
from playlog.models.setlists import IS_ENCORE, IS_SHOW_OPENER
from playlog.predictions import crowds, polling, recommendations, setlist, songs
from playlog.sources.tables import read_tables
