"""Access to a study's input tables and the derived views used by most queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tutorprep.plans.cleaning import CleanedLog, clean_log
from tutorprep.plans.demographics import get_latest_demographics
from tutorprep.plans.validation import validate_attempts
from tutorprep.sources.exports import unpack_exports
from tutorprep.sources.tables import TableReader
from tutorprep.workspace import new_folder


class Study(TableReader):
    """Table reader with derived views that are evaluated lazily, when a query uses them."""

    @cached_property
    def cleaned(self) -> CleanedLog:
        return clean_log(self.log, self.blocklist)

    @cached_property
    def attempts(self) -> DataFrame:
        """Cleaned attempts that pass validation."""
        return validate_attempts(self.cleaned.attempts).valid

    @property
    def survey(self) -> DataFrame:
        return self.cleaned.survey

    @property
    def demographics(self) -> DataFrame:
        """The latest sex and age for each student."""
        return get_latest_demographics(self.survey)

    def new_folder(self, prefix: str) -> str:
        """Return a new path for query output under the session's shared directory."""
        return new_folder(self.spark, prefix)

    def unpacked_exports(self) -> str:
        """Write the archived exports as CSV files and return the output directory."""
        output_dir = self.new_folder("exports")
        unpack_exports(self.export_lines, output_dir)
        return output_dir
