"""Reproducible synthetic facilities, patients and visits for populating a test warehouse.

Every value is a function of the seed and the row number, so tables of any size can be generated
in parallel and the output is deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    expr,
    get,
    left,
    lit,
    substr,
    timestamp_add,
)

from tallyward.functions.draws import UniformSampler
from tallyward.operators.calendars import date_spine
from tallyward.plans.layers import FACILITIES, PATIENTS, VISITS, Layer
from tallyward.schemas import (
    COST_RANGE,
    DURATION_RANGE,
    FACILITY_TYPES,
    LOAD_CUTOFF,
    NF3_PATIENTS,
)
from tallyward.sources.folders import resolve_job_folder, save_result

AGE_RANGE = (18, 100)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfghjklmnprstvwz" for vowel in "aeiou"
]
_STREET_KINDS = ("Street", "Road", "Lane", "Avenue", "Close", "Square")
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class SyntheticDataGenerator:
    """Generates a synthetic dataset from the given settings. All ranges are inclusive."""

    patient_count: int = 30
    seed: int = 0
    first_day: date = date(2000, 1, 1)
    last_day: date = date(2030, 1, 1)
    visits_per_day: tuple[int, int] = (7, 10)
    facility_types: Sequence[str] = FACILITY_TYPES
    ages_as_of: date = LOAD_CUTOFF

    def facilities(self, spark: SparkSession) -> DataFrame:
        """Generate one facility per type, with ids in list order, all in the same city and state."""
        row_sampler = UniformSampler(self.seed, "id")
        constant_sampler = UniformSampler(self.seed, lit(0))
        facility_type = get(lit(list(self.facility_types)), col("id").cast("int"))
        return spark.range(len(self.facility_types), numPartitions=1).select(
            (col("id") + 1).alias("facility_id"),
            concat_ws(" ", _random_word(row_sampler, "facility"), facility_type).alias(
                "facility_name"
            ),
            facility_type.alias("facility_type"),
            _random_street_address(row_sampler, "site").alias("address"),
            _random_word(constant_sampler, "city").alias("city"),
            _random_word(constant_sampler, "state").alias("state"),
        )

    def patients(self, spark: SparkSession) -> DataFrame:
        """Generate patients 1 to N with random names and addresses and uniformly distributed adult ages."""
        sampler = UniformSampler(self.seed, "id")
        max_birth_date = _years_before(self.ages_as_of, AGE_RANGE[0])
        min_birth_date_exclusive = _years_before(self.ages_as_of, AGE_RANGE[1] + 1)
        offset_days = sampler.between(
            "birth", 0, (max_birth_date - min_birth_date_exclusive).days - 1
        ).cast("int")
        return spark.range(1, self.patient_count + 1).select(
            col("id").alias("patient_id"),
            _random_word(sampler, "first_name").alias("first_name"),
            _random_word(sampler, "last_name").alias("last_name"),
            date_sub(lit(max_birth_date), offset_days).alias("date_of_birth"),
            concat_ws(
                "\n",
                _random_street_address(sampler, "home"),
                _random_word(sampler, "town"),
            ).alias("address"),
        )

    def visits(self, spark: SparkSession) -> DataFrame:
        """Generate uniformly sampled visits for each day in the range, or none if there are no patients."""
        min_visits, max_visits = self.visits_per_day
        slots = date_spine(
            spark,
            self.first_day,
            self.last_day,
            max_visits if self.patient_count else 0,
        )
        sampled = slots.filter(
            col("slot")
            < UniformSampler(self.seed, "day").between("visits", min_visits, max_visits)
        )
        sampler = UniformSampler(self.seed, "id")
        second_of_day = sampler.between("second", 0, _SECONDS_PER_DAY - 1)
        cost_cents = sampler.between("cost", COST_RANGE[0] * 100, COST_RANGE[1] * 100)
        return sampled.select(
            sampler.between("patient", 1, max(self.patient_count, 1)).alias(
                "patient_id"
            ),
            sampler.between("facility", 1, len(self.facility_types)).alias(
                "facility_id"
            ),
            timestamp_add(
                "SECOND", second_of_day, col("day").cast("timestamp_ntz")
            ).alias("visit_timestamp"),
            (cost_cents.cast("decimal(10,0)") * expr("0.01"))
            .cast("decimal(10,2)")
            .alias("treatment_cost"),
            sampler.between("duration", *DURATION_RANGE)
            .cast("int")
            .alias("duration_minutes"),
        )

    def source_layer(self, spark: SparkSession) -> Layer:
        """Return all three tables as a source layer with ``landed_on`` set to ``first_day``."""
        generators = {
            FACILITIES: self.facilities,
            PATIENTS: self.patients,
            VISITS: self.visits,
        }
        return Layer(
            lambda e: generators[e](spark).withColumn("landed_on", lit(self.first_day))
        )


def generate_patients(
    spark: SparkSession, data_dir: str, seed: int = SyntheticDataGenerator.seed
) -> DataFrame:
    """Generate synthetic patients, matching the patient count of the normalized layer."""
    return SyntheticDataGenerator(
        NF3_PATIENTS.read(spark, data_dir).count(), seed
    ).patients(spark)


def generate_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SyntheticDataGenerator.seed,
    first_day: date = SyntheticDataGenerator.first_day,
    last_day: date = SyntheticDataGenerator.last_day,
    visits_per_day: tuple[int, int] = SyntheticDataGenerator.visits_per_day,
) -> DataFrame:
    """Generate synthetic visits using the normalized layer's patient count, and save their facilities."""
    patient_count = NF3_PATIENTS.read(spark, data_dir).count()
    generator = SyntheticDataGenerator(
        patient_count, seed, first_day, last_day, visits_per_day
    )
    folder = resolve_job_folder(spark, output_dir, "synthetic")
    save_result(generator.facilities(spark), folder, "generated_facilities")
    return generator.visits(spark)


def _random_word(sampler: UniformSampler, field: str) -> Column:
    """Generate a capitalized, pronounceable word of four to six letters."""

    def sample_syllable(position: int) -> Column:
        all_syllables = "".join(
            text if position else text.title() for text in _SYLLABLES
        )
        index = sampler.between(f"{field}/{position}", 0, len(_SYLLABLES) - 1).cast(
            "int"
        )
        return substr(lit(all_syllables), 2 * index + 1, lit(2))

    return left(
        concat(*map(sample_syllable, range(3))),
        sampler.between(f"{field}/length", 4, 6).cast("int"),
    )


def _random_street_address(sampler: UniformSampler, field: str) -> Column:
    number = sampler.between(f"{field}/number", 1, 9999).cast("string")
    return concat_ws(
        " ",
        number,
        _random_word(sampler, field),
        sampler.choice(f"{field}/kind", _STREET_KINDS),
    )


def _years_before(as_of_date: date, years: int) -> date:
    """Subtract ``years`` from ``as_of_date``, mapping February 29 to February 28 in non-leap years."""
    try:
        return as_of_date.replace(year=as_of_date.year - years)
    except ValueError:
        return date(as_of_date.year - years, 2, 28)
