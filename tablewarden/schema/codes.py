"""SQL database error codes for rejected rows and requests."""

NULL_VALUE = 1048
DUPLICATE_KEY = 1062
TABLE_DENIED = 1142
COLUMN_DENIED = 1143
OUT_OF_RANGE = 1264
TOO_LONG = 1406
PARENT_IN_USE = 1451
UNKNOWN_PARENT = 1452
BUSINESS_RULE = 1644
CHECK_FAILED = 4025
