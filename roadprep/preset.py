"""Column names and thresholds of the road accident dataset.

Operators take names and bounds as arguments; this module gathers the values
used for police accident exports in one place so a job can be re-aimed at
another export by changing a preset, not the code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AccidentPreset:
    key: str = "accident_index"
    label: str = "accident_severity"
    date: str = "accident_date"
    time: str = "accident_time"
    year: str = "accident_year"
    weekday: str = "day_of_week"
    latitude: str = "latitude"
    longitude: str = "longitude"
    speed_limit: str = "speed_limit"
    vehicles: str = "number_of_vehicles"
    casualties: str = "number_of_casualties"
    road_type: str = "road_type"
    weather: str = "weather_conditions"
    surface: str = "road_surface_conditions"
    light: str = "light_conditions"
    area: str = "urban_or_rural_area"

    # Placeholder written into missing text cells.
    fill_value: str = "Unknown"
    # Valid ranges, bounds included.
    latitude_range: tuple[float, float] = (-90.0, 90.0)
    longitude_range: tuple[float, float] = (-180.0, 180.0)
    speed_range: tuple[float, float] = (0.0, 150.0)
    # Relative error of the approximate quartiles behind the outlier fences.
    quantile_error: float = 0.01
    fence_width: float = 1.5

    # Severity classes kept by balancing, and their ordinal scores.
    classes: tuple[str, ...] = ("slight", "serious", "fatal")
    severity_scores: tuple[tuple[str, int], ...] = (("fatal", 3), ("serious", 2), ("slight", 1))

    # Parts of the day by hour, bounds included; other hours are night.
    day_parts: tuple[tuple[str, int, int], ...] = (
        ("morning", 5, 11), ("afternoon", 12, 16), ("evening", 17, 20))
    default_day_part: str = "night"

    # Keywords of the high-risk flag: weather, surface and light terms.
    risk_weather_words: tuple[str, ...] = ("rain", "snow", "fog")
    risk_surface_words: tuple[str, ...] = ("wet", "snow", "ice")
    risk_light_words: tuple[str, ...] = ("dark", "night")

    # Administrative or replaced columns left out of the training table.
    dropped_columns: tuple[str, ...] = (
        "location_easting_osgr", "location_northing_osgr", "police_force",
        "local_authority_district", "local_authority_highway",
        "lsoa_of_accident_location", "accident_date", "accident_time")

    seed: int = 42

    @property
    def capped_columns(self) -> tuple[str, ...]:
        return (self.speed_limit, self.vehicles, self.casualties)

    @property
    def int_columns(self) -> tuple[str, ...]:
        return (self.speed_limit, self.vehicles, self.casualties, self.year)

    @property
    def count_columns(self) -> tuple[str, ...]:
        return (self.vehicles, self.casualties)

    @property
    def category_columns(self) -> tuple[str, ...]:
        return (self.road_type, self.weather, self.surface, self.light, self.area)

    @property
    def group_keys(self) -> tuple[str, ...]:
        return (self.road_type, self.weather)


ACCIDENTS = AccidentPreset()

# The same export under its original header.
EXPORTED_ACCIDENTS = AccidentPreset(
    key="Accident_Index", label="Accident_Severity", date="Date", time="Time", year="Year", weekday="Day_of_Week",
    latitude="Latitude", longitude="Longitude", speed_limit="Speed_limit", vehicles="Number_of_Vehicles",
    casualties="Number_of_Casualties", road_type="Road_Type", weather="Weather_Conditions",
    surface="Road_Surface_Conditions", light="Light_Conditions", area="Urban_or_Rural_Area",
    dropped_columns=("Location_Easting_OSGR", "Location_Northing_OSGR", "Police_Force", "Local_Authority_(District)",
                     "Local_Authority_(Highway)", "LSOA_of_Accident_Location", "Date", "Time"))

# Names of the derived columns, shared by every step that adds them.
DATE_STD = "Date_std"
TIME_STD = "Time_std"
HOUR_OF_DAY = "Hour_of_Day"
IS_WEEKEND = "Is_Weekend"
MONTH = "Month"
QUARTER = "Quarter"
TIME_PERIOD = "Time_Period"
VEHICLES_PER_CASUALTY = "Vehicles_Per_Casualty"
SEVERITY_SCORE = "Severity_Score"
HIGH_RISK = "High_Risk_Conditions"
