-- Operations in the months of 2025.
SELECT year, month, operations FROM {calendar_months} WHERE year = 2025
