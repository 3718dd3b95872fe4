"""Vaccination follow-up and planning."""

from pyspark.sql import DataFrame, SparkSession
from cradlewatch.operators.schedule import Schedule
from cradlewatch.plans.dataset import Dataset
from cradlewatch.sources.editions import parse_schedule_files
