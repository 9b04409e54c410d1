"""Default parameters shared across jobs."""

from datetime import datetime

from forumlake.functions.eras import FIVE_YEAR_ERAS

# The account deleted by single-user erasure jobs.
ERASED_USER_ID = 9

# Accounts last accessed before this cutoff are dormant and are targeted by bulk erasure.
DORMANT_BEFORE = datetime(2012, 1, 1)

# Era boundary years, before and after rolling the archive forward by one era.
ERA_YEARS = FIVE_YEAR_ERAS.years
NEXT_ERA_YEARS = (2010, 2015, 2020, 2025, 2030)

# The era that retention jobs expire.
EXPIRED_ERA = "2005to2010"

# End of the one-year window of accepted answers that defines the engagement cohort.
COHORT_AS_OF = datetime(2022, 6, 5, 6, 39, 59, 280_000)

# Start, midpoint and end of the one-year scoring window.
SCORING_START = datetime(2021, 7, 1)
SCORING_MIDDLE = datetime(2022, 1, 1)
SCORING_END = datetime(2022, 7, 1)

# Models are trained on data before this cutoff and predict outcomes after it.
MODEL_SPLIT_TIME = datetime(2022, 5, 1)
