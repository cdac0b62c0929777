"""adpulse: daily reporting for mobile-app advertising campaigns on Spark.

Builds daily reports by network, asset and country from landed campaign,
creative and conversion extracts; estimates late conversions with a fitted lag
curve; tracks conversion cohorts; reconstructs bid and budget history; watches
creative changes and policy approvals; decodes iOS attribution postbacks; and
keeps report history current by restating a recent window each day.
"""
