SELECT * FROM ${gold_regional_risk}
