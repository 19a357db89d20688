-- Order of arrival makes no difference.
-- uses: features_monthly
SELECT * FROM features_monthly
