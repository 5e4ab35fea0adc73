"""Status and type constants used in the logs."""

# Copy and load statuses.
SUCCESS, FAILED = "Success", "Failed"

# Load types.
FULL, INCREMENTAL = "Full", "Incremental"

# Check statuses: the two sides match, they differ, or one could not be read.
PASS, FAIL, ERROR = "Pass", "Fail", "Error"

# Check types.
ROWCOUNT = "rowcount"
CHECKSUM = "checksum"
MEDALLION = "medallion"

# Registry statuses other than the result of a table's last load.
NOT_STARTED = "Not Started"
INITIAL_LOAD_COMPLETE = "Initial Load Complete"
RESET = "Reset for Full Load"
