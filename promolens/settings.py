"""Project defaults, which can be overridden through job arguments."""

# Default campaign ID for reports.
MAIN_CAMPAIGN = "PR2404A"

# Length of the pre- and post-campaign comparison periods.
COMPARISON_DAYS = 21

# Default seed for all pseudo-random operations.
SEED = 20240601
