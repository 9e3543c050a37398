"""Default reporting dates for jobs. All times are UTC."""

AS_OF = "2023-07-01"
FIRST_REPORT_DAY = "2023-01-01"
LAST_REPORT_DAY = "2023-06-30"
ARCHIVE_BEFORE = "2023-04-01"
TRAIN_BEFORE = "2023-05-01"
LAST_MONTH_START = "2023-06-01"
