"""Column names and defaults shared by all jobs."""

ID_COLUMN = "household_id"

# Household attributes. Coded columns arrive as strings and are modelled as integers.
CODED_COLUMNS = (
    "estimated_hh_income",
    "household_size",
    "number_adults",
    "number_children",
)
CATEGORICAL_COLUMNS = ("owner_renter", "home_property_type")
COVARIATES = CODED_COLUMNS + CATEGORICAL_COLUMNS

# Advertising channels. Each is the name of both a feed folder and a 0/1 flag column.
CHANNELS = ("tvonly", "webonly", "tvandweb")

# Minimum and maximum visit duration that counts as a response, in minutes, both inclusive.
QUALIFYING_MINUTES = (30, 240)

DEFAULT_SEED = 42
