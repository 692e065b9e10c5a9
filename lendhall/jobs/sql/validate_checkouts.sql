WITH $validated_checkouts
SELECT * FROM validated
