"""Schema definitions for the raw records and the tables built from them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
WHOLE_DECIMAL = DecimalType(18, 0)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order. A repeated name keeps its position and takes the new type."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Music: raw records

EVENT = schema_of(
    artist=TEXT,
    auth=TEXT,
    first_name=TEXT,
    gender=TEXT,
    item_in_session=INT,
    last_name=TEXT,
    length=DOUBLE,
    level=TEXT,
    location=TEXT,
    method=TEXT,
    page=TEXT,
    registration=LONG,
    session_id=LONG,
    song=TEXT,
    status=INT,
    ts=LONG,
    user_agent=TEXT,
    user_id=LONG,
)

SONG_RECORD = schema_of(
    num_songs=INT,
    artist_id=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    artist_location=TEXT,
    artist_name=TEXT,
    song_id=TEXT,
    title=TEXT,
    duration=DOUBLE,
    year=INT,
)

REJECTED_LINE = schema_of(source_file=TEXT, line=TEXT, reason=TEXT, field=TEXT)
REJECTED_EVENT = schema_of(EVENT, reason=TEXT)

# Music: star schema

SONGPLAYS = schema_of(
    songplay_id=LONG,
    start_time=TIMESTAMP,
    user_id=LONG,
    level=TEXT,
    song_id=TEXT,
    artist_id=TEXT,
    session_id=LONG,
    location=TEXT,
    user_agent=TEXT,
)
HASHED_SONGPLAYS = schema_of(SONGPLAYS, songplay_id=TEXT)
USERS = schema_of(
    user_id=LONG, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT
)
SONGS = schema_of(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DOUBLE)
ARTISTS = schema_of(
    artist_id=TEXT, name=TEXT, location=TEXT, latitude=DOUBLE, longitude=DOUBLE
)
TIME = schema_of(
    start_time=TIMESTAMP, hour=INT, day=INT, week=INT, month=INT, year=INT, weekday=INT
)

# Border arrivals: raw records

ARRIVAL = schema_of(
    cicid=DOUBLE,
    i94yr=DOUBLE,
    i94mon=DOUBLE,
    i94cit=DOUBLE,
    i94res=DOUBLE,
    i94port=TEXT,
    arrdate=DOUBLE,
    i94mode=DOUBLE,
    i94addr=TEXT,
    depdate=DOUBLE,
    i94bir=DOUBLE,
    i94visa=DOUBLE,
    count=DOUBLE,
    dtadfile=TEXT,
    visapost=TEXT,
    occup=TEXT,
    entdepa=TEXT,
    entdepd=TEXT,
    entdepu=TEXT,
    matflag=TEXT,
    biryear=DOUBLE,
    dtaddto=TEXT,
    gender=TEXT,
    insnum=TEXT,
    airline=TEXT,
    admnum=DOUBLE,
    fltno=TEXT,
    visatype=TEXT,
)

CITY_DEMOGRAPHICS = schema_of(
    city=TEXT,
    state_name=TEXT,
    median_age=DOUBLE,
    male_population=INT,
    female_population=INT,
    total_population=INT,
    number_of_veterans=INT,
    foreign_born=INT,
    average_household_size=DOUBLE,
    state_code=TEXT,
    race=TEXT,
    count=INT,
)

# Border arrivals: star schema

ARRIVAL_FACT = schema_of(
    id=DOUBLE,
    year=DOUBLE,
    month=DOUBLE,
    birth_country_code=DOUBLE,
    residence_code=DOUBLE,
    port_code=TEXT,
    arrdate=DOUBLE,
    arr_mode=DOUBLE,
    state=TEXT,
    dep_date=DOUBLE,
    age=DOUBLE,
    visa_code=DOUBLE,
    count=DOUBLE,
    dtadfile=TEXT,
    visa_post=TEXT,
    arr_flag=TEXT,
    dep_flag=TEXT,
    match_flag=TEXT,
    birth_year=DOUBLE,
    stay_until=TEXT,
    gender=TEXT,
    airline=TEXT,
    adm_num=DOUBLE,
    flight_num=TEXT,
    visa_type_id=LONG,
    arr_date=DATE,
)
ARRIVAL_DATES = schema_of(
    arrdate=DOUBLE,
    arr_date=DATE,
    arr_day=INT,
    arr_week=INT,
    arr_month=INT,
    arr_year=INT,
    arr_weekday=INT,
    id=LONG,
)
VISA_TYPES = schema_of(visa_type=TEXT, visa_type_id=LONG)
PORTS = schema_of(port_code=TEXT, city=TEXT, state=TEXT)
DEMOGRAPHICS = schema_of(CITY_DEMOGRAPHICS, id=LONG)

# Data quality

CHECK_RESULT = schema_of(check_name=TEXT, observed=LONG, expected=LONG, passed=BOOLEAN)
