"""Models trained on warehouse tables: attrition, expected salary, pay forecasts and anomalies."""
