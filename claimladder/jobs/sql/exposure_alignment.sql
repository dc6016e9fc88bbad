-- uses: exposure_summary, ultimate_loss
SELECT summary.*, years.ultimate_loss,
       CASE WHEN earned_premium <> 0 THEN years.ultimate_loss / earned_premium END AS loss_ratio
FROM exposure_summary summary
LEFT JOIN ultimate_loss years USING (accident_year)
