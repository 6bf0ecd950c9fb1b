"""Fixed facts about the published utilization files."""

# Years whose yearly files carry the suppression flag and the units field in
# each other's position (fields 8 and 9 exchanged).
SWAPPED_YEARS = ("1995", "1998", "1999", "2000", "2002", "2007", "2008", "2010")

# Inclusive year range of the dense yearly series.
DEFAULT_YEARS = (1992, 2018)

# Placeholder state code of facts with no state assigned.
UNASSIGNED_STATE = "XX"

# Label of the single series that collapses every item of a national table.
NATIONAL_AREA = "national"

# Widths of the labeler, product and package segments of an 11-digit code.
SEGMENT_WIDTHS = (5, 4, 2)

# Correlation threshold under which a pair counts as strongly opposed.
OPPOSED_BELOW = -0.89

# Default number of series kept by the top-K reports.
DEFAULT_K = 10

# Fact key of one published utilization row, and the columns that order its
# versions (the latest load wins; ties go to the greater source file name).
FACT_KEY = ("utilization_type", "state", "ndc", "year", "quarter")
VERSION_ORDER = ("loaded_at", "source_file")
